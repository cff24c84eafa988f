-- Per treated pilot user in the first three days: the last signup click (latest time, then
-- greatest event id) and whether the user registered.
SELECT uid,
       first({'country': country, 'event_type': event_type, 'ts_ms': ts_ms, 'event_id': event_id}
             ORDER BY ts_ms DESC, event_id DESC, country DESC, event_type DESC)
           FILTER (event_type <> 'REGISTRATION_COMPLETE') AS click,
       bool_or(event_type = 'REGISTRATION_COMPLETE') AS registered
FROM app_events
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK',
                     'SIGNUP_SCREEN_KAKAO_CLICK', 'REGISTRATION_COMPLETE')
  AND part_year = '2023'
  AND upper(country) IN ('DE', 'KR')
  AND ab_group BETWEEN 1 AND 5
  AND ts_ms >= epoch_ms(TIMESTAMP '2023-07-31') AND ts_ms < epoch_ms(TIMESTAMP '2023-08-03')
  AND uid IS NOT NULL
GROUP BY uid
