-- Per user: pilot-window spend, purchases with a product and the spender flag.
SELECT uid,
       CAST(SUM(amount) AS DECIMAL(38, 2)) AS spend,
       CAST(COUNT(pid) AS BIGINT) AS nb_spends,
       CAST(COUNT(DISTINCT uid) AS BIGINT) AS nb_spender
FROM purchases
WHERE DATE '1970-01-01' + CAST(floor(epoch_us(purchased_at) / 86400000000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-08'
GROUP BY uid
