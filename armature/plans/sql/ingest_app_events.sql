-- Each distinct valid raw event once: a user, and a clock from 2020 up to its arrival.
SELECT DISTINCT event_id, uid, ts_ms, country, ab_group, event_type, part_year, ingested_at,
       device_id, app_version, props
FROM app_events
WHERE uid IS NOT NULL AND ts_ms >= 1577836800000 AND ts_ms <= epoch_us(ingested_at) // 1000
