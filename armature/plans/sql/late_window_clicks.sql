-- Per country and arm: follow-up clicks, those arriving after the window closed, those outside the 2023 partition.
SELECT upper(country) AS country,
       CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm,
       CAST(COUNT(*) AS BIGINT) AS clicks,
       CAST(SUM(CASE WHEN epoch_us(ingested_at) >= 1695254400000000 THEN 1 ELSE 0 END) AS BIGINT) AS after_close,
       CAST(SUM(CASE WHEN part_year <> '2023' THEN 1 ELSE 0 END) AS BIGINT) AS outside_partition
FROM app_events
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
GROUP BY 1, 2
