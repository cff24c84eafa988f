-- Normal-approximation two-sided p-value per follow-up arm test cell.
SELECT country, metric, z, p_asymptotic AS p_value
FROM (
${followup_arm_tests}
)
WHERE country IN ('DE', 'KR')
