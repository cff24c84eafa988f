-- Users per country and bucket of the follow-up clicks with each bucket's share.
WITH users AS (
    SELECT upper(country) AS country, ab_group, COUNT(DISTINCT uid) AS users
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
      AND uid IS NOT NULL
    GROUP BY 1, 2
)
SELECT country, ab_group, CAST(users AS BIGINT) AS users,
       CAST(users AS DOUBLE) / SUM(users) OVER (PARTITION BY country) AS share
FROM users
