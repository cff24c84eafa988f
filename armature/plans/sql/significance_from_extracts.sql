-- The follow-up tests of a fixed list of pairs, one row for each even if a sample is empty.
WITH methods AS (
    SELECT unnest(['EMAIL', 'FACEBOOK', 'GOOGLE', 'KAKAO']) AS method
), pairs AS (
    SELECT 'arm' AS comparison, country, 'ON' AS group_a, 'OFF' AS group_b FROM (SELECT unnest(['DE', 'KR']) AS country)
    UNION ALL
    SELECT 'method', country, 'SIGNUP_SCREEN_' || a.method || '_CLICK', 'SIGNUP_SCREEN_' || b.method || '_CLICK'
    FROM methods a JOIN methods b ON a.method < b.method, (SELECT unnest(['DE', 'KR']) AS country)
    WHERE country = 'KR' OR b.method <> 'KAKAO'
), asked AS (
    SELECT *, unnest(['rev', 'num_installs', 'spend', 'is_d1_ret', 'is_d7_ret']) AS metric FROM pairs
), sizes AS (
    SELECT country, arm AS member_of, count(*) AS n
    FROM (${metric_samples}) WHERE metric = 'rev' GROUP BY ALL
    UNION ALL
    SELECT upper(country), event_type, count(DISTINCT coalesce(uid, -1))
    FROM app_events
    WHERE part_year = '2023' AND upper(country) IN ('DE', 'KR') AND ab_group BETWEEN 1 AND 50
      AND event_type LIKE 'SIGNUP~_SCREEN~_%~_CLICK' ESCAPE '~'
      AND ts_ms >= epoch_ms(TIMESTAMP '2023-09-13') AND ts_ms < epoch_ms(TIMESTAMP '2023-09-21')
    GROUP BY ALL
), tests AS (
    SELECT 'arm' AS comparison, country, metric, 'ON' AS group_a, 'OFF' AS group_b, u, p_value FROM (${compare_arms})
    UNION ALL
    SELECT 'method', country, metric, method_a, method_b, u, p_value FROM (${compare_methods})
)
SELECT comparison, country, metric, group_a, group_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, coalesce(u, 0) AS u, p_value
FROM asked
LEFT JOIN tests USING (comparison, country, metric, group_a, group_b)
LEFT JOIN (SELECT country, member_of AS group_a, n FROM sizes) a USING (country, group_a)
LEFT JOIN (SELECT country, member_of AS group_b, n FROM sizes) b USING (country, group_b)
