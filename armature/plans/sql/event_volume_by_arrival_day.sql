-- Rows per year partition, UTC arrival day and event type, with copies and missing fields counted.
WITH per_row AS (
    SELECT event_id, uid, ts_ms, country, ab_group, event_type, part_year, ingested_at,
           device_id, app_version, props, COUNT(*) AS copies
    FROM app_events
    GROUP BY ALL
)
SELECT part_year,
       DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000.0) AS INTEGER) AS "day",
       event_type,
       CAST(SUM(copies) AS BIGINT) AS "rows",
       CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(CASE WHEN uid IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_uid,
       CAST(SUM(CASE WHEN country IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_country,
       CAST(SUM(CASE WHEN ab_group IS NULL OR ab_group NOT BETWEEN 1 AND 100 THEN copies ELSE 0 END) AS BIGINT) AS unassigned
FROM per_row
GROUP BY 1, 2, 3
