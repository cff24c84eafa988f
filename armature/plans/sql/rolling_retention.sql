-- Per pilot user and click day: active on or after day 1 and day 7 after the click.
WITH keys AS (
    SELECT DISTINCT uid, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date"
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-08'
      AND uid IS NOT NULL
), last_active AS (
    SELECT uid, MAX(activity_date) AS last_day FROM user_activity GROUP BY uid
)
SELECT k.uid,
       k."date",
       CAST(CASE WHEN k."date" + 1 <= l.last_day THEN 1 ELSE 0 END AS INTEGER) AS is_d1_ret,
       CAST(CASE WHEN k."date" + 7 <= l.last_day THEN 1 ELSE 0 END AS INTEGER) AS is_d7_ret
FROM keys k
LEFT JOIN last_active l ON l.uid = k.uid
