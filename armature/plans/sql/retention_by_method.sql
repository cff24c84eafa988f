-- Day-1 and day-7 rolling retention per country and method over treated pilot outcome rows.
WITH keys AS (
    SELECT DISTINCT uid, upper(country) AS country, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date", event_type
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND ab_group BETWEEN 1 AND 5
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-08'
), last_active AS (
    SELECT uid, MAX(activity_date) AS last_day FROM user_activity GROUP BY uid
)
SELECT k.country, k.event_type,
       CAST(COUNT(*) AS BIGINT) AS units,
       AVG(CASE WHEN k."date" + 1 <= l.last_day THEN 1.0 ELSE 0.0 END)::DOUBLE AS d1_rate,
       AVG(CASE WHEN k."date" + 7 <= l.last_day THEN 1.0 ELSE 0.0 END)::DOUBLE AS d7_rate
FROM keys k
LEFT JOIN last_active l ON l.uid = k.uid
GROUP BY k.country, k.event_type
