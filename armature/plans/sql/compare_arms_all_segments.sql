-- ON against OFF in the follow-up for every non-NULL upper-cased country.
SELECT country, metric, n_a, n_b, u, p_value
FROM (
${followup_arm_tests}
)
