-- Revenue, installs and spend per follow-up user, summed from the first click day up to each later day.
WITH exposed AS (
    SELECT uid, upper(country) AS country, CASE WHEN ab_group <= 50 THEN 'ON' ELSE 'OFF' END AS arm,
           CAST(min(epoch_ms(ts_ms)) AS DATE) AS first_day
    FROM app_events
    WHERE uid IS NOT NULL AND ab_group BETWEEN 1 AND 100 AND part_year = '2023' AND upper(country) IN ('DE', 'KR')
      AND event_type LIKE 'SIGNUP\_SCREEN\_%\_CLICK' ESCAPE '\'
      AND epoch_ms(ts_ms) >= TIMESTAMP '2023-09-13' AND epoch_ms(ts_ms) < TIMESTAMP '2023-09-21'
    GROUP BY ALL
), curve AS (
    SELECT *, CAST(unnest(range(31)) AS INTEGER) AS day_n FROM exposed
), installed AS (
    SELECT c.uid, c.country, c.arm, day_n, sum(rev) / 100.0 AS revenue, count(DISTINCT pid) AS games
    FROM curve c JOIN installs i ON i.uid = c.uid AND i.state = 2
     AND epoch_us(createdat) // 86400000000 BETWEEN first_day - DATE '1970-01-01' AND first_day - DATE '1970-01-01' + day_n
    GROUP BY ALL
), bought AS (
    SELECT c.uid, c.country, c.arm, day_n, sum(amount) AS spend
    FROM curve c JOIN purchases p ON p.uid = c.uid
     AND epoch_us(purchased_at) // 86400000000 BETWEEN first_day - DATE '1970-01-01' AND first_day - DATE '1970-01-01' + day_n
    GROUP BY ALL
)
SELECT country, arm, day_n, count(*) AS users, avg(coalesce(revenue, 0)) AS revenue_per_user,
       avg(coalesce(games, 0)) AS installs_per_user, CAST(avg(coalesce(spend, 0)) AS DOUBLE) AS spend_per_user
FROM curve LEFT JOIN installed USING (uid, country, arm, day_n) LEFT JOIN bought USING (uid, country, arm, day_n)
GROUP BY country, arm, day_n
