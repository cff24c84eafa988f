-- Per user: confirmed pilot-window install revenue (cents / 100, exact) and distinct games.
SELECT uid,
       CAST(CAST(SUM(rev) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS rev,
       CAST(COUNT(DISTINCT pid) AS BIGINT) AS num_installs
FROM installs
WHERE state = 2
  AND DATE '1970-01-01' + CAST(floor(epoch_us(createdat) / 86400000000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-08'
GROUP BY uid
