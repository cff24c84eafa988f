-- Every follow-up test of every country, with p-values adjusted for the false discovery rate over all of them.
WITH tests AS (
    SELECT 'arm' AS comparison, country, metric, 'ON' AS group_a, 'OFF' AS group_b, n_a, n_b, p_value
    FROM (${compare_arms_all_segments})
    UNION ALL
    SELECT 'method', country, metric, method_a, method_b, n_a, n_b, p_value
    FROM (${compare_methods_all_segments})
), family AS (
    SELECT p_value AS p, sum(count(*)) OVER (ORDER BY p_value) AS at_or_below, sum(count(*)) OVER () AS m
    FROM tests WHERE p_value IS NOT NULL GROUP BY p_value
), adjusted AS (
    SELECT p, min(p * m / at_or_below) OVER (ORDER BY p DESC) AS q FROM family
)
SELECT tests.*, q AS q_value, q < 0.05 AS discovery
FROM tests LEFT JOIN adjusted ON p = p_value
