-- Each distinct invalid raw event once, with the first rule it breaks.
SELECT DISTINCT * FROM (
    SELECT event_id, uid, ts_ms, country, ab_group, event_type, part_year, ingested_at,
           device_id, app_version, props,
           CASE WHEN uid IS NULL THEN 'null_uid'
                WHEN ts_ms < 1577836800000 THEN 'clock_before_2020'
                WHEN ts_ms > epoch_us(ingested_at) // 1000 THEN 'clock_after_arrival' END AS reason
    FROM app_events
)
WHERE reason IS NOT NULL
