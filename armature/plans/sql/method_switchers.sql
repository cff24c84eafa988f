-- Per country: treated pilot users and those who clicked two or more methods.
WITH per_user AS (
    SELECT upper(country) AS country, uid, COUNT(DISTINCT event_type) AS methods
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND ab_group BETWEEN 1 AND 5
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-08'
      AND uid IS NOT NULL
    GROUP BY 1, 2
)
SELECT country,
       CAST(COUNT(*) AS BIGINT) AS users,
       CAST(SUM(CASE WHEN methods >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS switchers,
       CAST(SUM(CASE WHEN methods >= 2 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS share
FROM per_user
GROUP BY country
