-- Rolling retention curve per country and arm of the follow-up test, days 1 to 30.
WITH units AS (
    SELECT DISTINCT uid, upper(country) AS country, CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date"
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
      AND uid IS NOT NULL
), last_active AS (
    SELECT uid, MAX(activity_date) AS last_day FROM user_activity GROUP BY uid
), days AS (
    SELECT CAST(range AS INTEGER) AS day_n FROM range(1, 31)
)
SELECT u.country, u.arm, d.day_n,
       CAST(COUNT(*) AS BIGINT) AS units,
       CAST(SUM(CASE WHEN u."date" + d.day_n <= l.last_day THEN 1 ELSE 0 END) AS BIGINT) AS retained,
       CAST(SUM(CASE WHEN u."date" + d.day_n <= l.last_day THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS rate
FROM units u
CROSS JOIN days d
LEFT JOIN last_active l ON l.uid = u.uid
WHERE u.arm IS NOT NULL
GROUP BY u.country, u.arm, d.day_n
