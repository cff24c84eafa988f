-- Every pilot signup click: user, upper-cased country, UTC day, arm and method.
SELECT event_id,
       uid,
       upper(country) AS country,
       DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date",
       CASE WHEN ab_group BETWEEN 1 AND 5 THEN 'ON' WHEN ab_group BETWEEN 6 AND 100 THEN 'OFF' END AS arm,
       event_type
FROM app_events
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-08'
