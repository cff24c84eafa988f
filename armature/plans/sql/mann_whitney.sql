-- General rank test on the follow-up arm samples with the chosen method.
SELECT country, metric, n_a, n_b, u, p_value, method
FROM (
${followup_arm_tests}
)
WHERE country IN ('DE', 'KR')
