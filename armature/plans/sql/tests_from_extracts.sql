-- Verdicts from CSV extracts equal those from the tables.
FROM (
${experiment_report}
)
