-- Users who reach each stage between the signup page and a purchase, in the order of time.
WITH seen AS (
    SELECT uid, upper(country) AS country, CASE WHEN ab_group <= 50 THEN 'ON' ELSE 'OFF' END AS arm, event_type, ts_ms * 1000 AS since
    FROM app_events
    WHERE uid IS NOT NULL AND ab_group BETWEEN 1 AND 100 AND part_year = '2023' AND upper(country) IN ('DE', 'KR')
      AND ts_ms >= epoch_ms(TIMESTAMP '2023-09-13') AND ts_ms < epoch_ms(TIMESTAMP '2023-09-21')
), t1 AS (
    SELECT uid, country, arm, min(since) AS since FROM seen WHERE event_type = 'SIGNUP_SCREEN_VIEW' GROUP BY ALL
), t2 AS (
    SELECT uid, country, arm, min(seen.since) AS since FROM t1 JOIN seen USING (uid, country, arm)
    WHERE seen.since >= t1.since AND event_type LIKE 'SIGNUP~_SCREEN~_%~_CLICK' ESCAPE '~' GROUP BY ALL
), t3 AS (
    SELECT uid, country, arm, min(seen.since) AS since FROM t2 JOIN seen USING (uid, country, arm)
    WHERE seen.since >= t2.since AND event_type = 'REGISTRATION_COMPLETE' GROUP BY ALL
), t4 AS (
    SELECT uid, country, arm, min(epoch_us(createdat)) AS since FROM t3 JOIN installs USING (uid)
    WHERE epoch_us(createdat) >= t3.since AND state = 2 AND epoch_us(createdat) < epoch_us(TIMESTAMP '2023-09-21') GROUP BY ALL
), t5 AS (
    SELECT uid, country, arm, min(epoch_us(purchased_at)) AS since FROM t4 JOIN purchases USING (uid)
    WHERE epoch_us(purchased_at) >= t4.since AND epoch_us(purchased_at) < epoch_us(TIMESTAMP '2023-09-21') GROUP BY ALL
), reached AS (
    SELECT country, arm, 1 AS stage FROM t1 UNION ALL SELECT country, arm, 2 FROM t2 UNION ALL SELECT country, arm, 3 FROM t3
    UNION ALL SELECT country, arm, 4 FROM t4 UNION ALL SELECT country, arm, 5 FROM t5
), counted AS (
    SELECT country, arm, s.stage, s.stage_name, count_if(reached.stage = s.stage) AS users
    FROM reached
    CROSS JOIN (VALUES (1, 'view'), (2, 'click'), (3, 'registration'), (4, 'install'), (5, 'purchase')) AS s(stage, stage_name)
    GROUP BY ALL
)
SELECT country, arm, stage, stage_name, users,
       CAST(users AS DOUBLE) / nullif(lag(users) OVER (PARTITION BY country, arm ORDER BY stage), 0) AS step_rate,
       CAST(users AS DOUBLE) / first(users) OVER (PARTITION BY country, arm ORDER BY stage) AS total_rate
FROM counted
