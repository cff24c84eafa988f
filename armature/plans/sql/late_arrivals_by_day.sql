-- Per UTC client day: rows, rows over a day late, greatest delay and clock-ahead rows.
WITH d AS (
    SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "day", epoch_us(ingested_at) // 1000 - ts_ms AS delay
    FROM app_events
)
SELECT "day",
       CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(SUM(CASE WHEN delay > 86400000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(MAX(delay) AS BIGINT) AS max_delay_ms,
       CAST(SUM(CASE WHEN delay < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_delay_rows
FROM d
GROUP BY "day"
