-- Follow-up ON against OFF per country and metric.
SELECT country, metric, n_a, n_b, u, p_value
FROM (
${followup_arm_tests}
)
WHERE country IN ('DE', 'KR')
