-- Follow-up arm tests with their verdict at 5%.
SELECT country, metric, n_a, n_b, u, p_value, p_value < 0.05 AS reject_null
FROM (
${followup_arm_tests}
)
WHERE country IN ('DE', 'KR')
