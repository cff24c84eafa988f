-- Follow-up users seen in two arms or two countries.
WITH c AS (
    SELECT uid, upper(country) AS country, CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
      AND uid IS NOT NULL
), per_user AS (
    SELECT uid,
           COALESCE(list_sort(list_distinct(list(arm) FILTER (WHERE arm IS NOT NULL))), CAST([] AS VARCHAR[])) AS arms,
           list_sort(list_distinct(list(country))) AS countries,
           CAST(COUNT(*) AS BIGINT) AS clicks
    FROM c
    GROUP BY uid
)
SELECT uid, arms, countries, clicks
FROM per_user
WHERE len(arms) >= 2 OR len(countries) >= 2
