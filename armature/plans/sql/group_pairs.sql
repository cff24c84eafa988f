-- Per country, every pair of signup methods with treated follow-up clicks.
WITH present AS (
    SELECT DISTINCT upper(country) AS country, event_type
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND ab_group BETWEEN 1 AND 50
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
)
SELECT a.country, a.event_type AS method_a, b.event_type AS method_b
FROM present a
JOIN present b ON a.country = b.country AND a.event_type < b.event_type
