-- One clean outcome row per follow-up user who clicked in a single country and arm.
WITH users AS (
    SELECT uid, min(upper(country)) AS country, min(CASE WHEN ab_group <= 50 THEN 'ON' ELSE 'OFF' END) AS arm,
           CAST(make_timestamp(min(ts_ms) * 1000) AS DATE) AS first_click
    FROM (${ingest_app_events})
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023' AND upper(country) IN ('DE', 'KR') AND ab_group BETWEEN 1 AND 100
      AND ts_ms >= epoch_ms(TIMESTAMP '2023-09-13') AND ts_ms < epoch_ms(TIMESTAMP '2023-09-21')
    GROUP BY uid
    HAVING count(DISTINCT upper(country)) = 1 AND count(DISTINCT ab_group <= 50) = 1
), earned AS (
    SELECT uid, sum(rev) AS cents, count(DISTINCT pid) AS games FROM (${current_install_state})
    WHERE state = 2 AND epoch_us(createdat) >= epoch_us(TIMESTAMP '2023-09-13') AND epoch_us(createdat) < epoch_us(TIMESTAMP '2023-09-21')
    GROUP BY uid
), spent AS (
    SELECT uid, sum(amount) AS spend FROM (${merge_purchases})
    WHERE epoch_us(purchased_at) >= epoch_us(TIMESTAMP '2023-09-13') AND epoch_us(purchased_at) < epoch_us(TIMESTAMP '2023-09-21')
    GROUP BY uid
), active AS (
    SELECT uid, max(activity_date) AS last_day FROM user_activity GROUP BY uid
)
SELECT uid, country, arm, first_click, CAST(coalesce(cents, 0) AS DECIMAL(36, 0)) * 0.01 AS rev, coalesce(games, 0) AS num_installs,
       coalesce(spend, 0) AS spend, CAST(coalesce(first_click + 1 <= last_day, FALSE) AS INTEGER) AS is_d1_ret,
       CAST(coalesce(first_click + 7 <= last_day, FALSE) AS INTEGER) AS is_d7_ret
FROM users LEFT JOIN earned USING (uid) LEFT JOIN spent USING (uid) LEFT JOIN active USING (uid)
