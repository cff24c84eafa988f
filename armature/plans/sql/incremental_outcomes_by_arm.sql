-- The incrementally maintained pilot arm table ends equal to the batch table.
FROM (
${outcomes_by_arm}
)
