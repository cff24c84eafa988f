-- Share of follow-up clicks per country and arm at least 1 and 7 days old on 2023-09-20.
SELECT upper(country) AS country,
       CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm,
       CAST(AVG(CASE WHEN DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) + 1 <= DATE '2023-09-20' THEN 1 ELSE 0 END) AS DOUBLE) AS d1_mature,
       CAST(AVG(CASE WHEN DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) + 7 <= DATE '2023-09-20' THEN 1 ELSE 0 END) AS DOUBLE) AS d7_mature
FROM app_events
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
GROUP BY 1, 2
