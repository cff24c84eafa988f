-- Per treated pilot user and upper-cased country: registration completed in the first three days.
SELECT uid,
       upper(country) AS country,
       CAST(MAX(CASE WHEN event_type = 'REGISTRATION_COMPLETE' THEN 1 ELSE 0 END) AS INTEGER) AS converted
FROM app_events
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK', 'REGISTRATION_COMPLETE')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND ab_group BETWEEN 1 AND 5
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-07-31' AND DATE '2023-08-02'
      AND uid IS NOT NULL
GROUP BY uid, upper(country)
