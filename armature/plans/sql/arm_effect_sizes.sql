-- Median of all ON minus OFF differences, and the share of pairs in which ON has the greater value.
WITH members AS (
${metric_samples}
), pairs AS (
    SELECT country, metric, CAST(a."value" - b."value" AS DOUBLE) AS difference
    FROM members a JOIN members b USING (country, metric)
    WHERE a.arm = 'ON' AND b.arm = 'OFF'
), sizes AS (
    SELECT country, metric, count_if(arm = 'ON')::BIGINT AS n_a, count_if(arm = 'OFF')::BIGINT AS n_b
    FROM members GROUP BY country, metric
)
SELECT country, metric, n_a, n_b, median(difference) AS shift,
       avg(CASE WHEN difference > 0 THEN 1.0 WHEN difference = 0 THEN 0.5 ELSE 0.0 END) AS superiority
FROM pairs JOIN sizes USING (country, metric)
GROUP BY country, metric, n_a, n_b
