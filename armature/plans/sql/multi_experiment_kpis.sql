-- KPIs per experiment, country and arm. What a user is worth counts once for each of their clicks.
WITH experiments(experiment, first_day, last_day, treated_buckets) AS (
    VALUES ('pilot', DATE '2023-07-31', DATE '2023-08-08', 5), ('followup', DATE '2023-09-13', DATE '2023-09-20', 50)
), money AS (
    SELECT uid, createdat AS moment, rev AS cents, pid AS game, NULL AS paid FROM installs WHERE state = 2
    UNION ALL
    SELECT uid, purchased_at, NULL, NULL, amount FROM purchases
), worth AS (
    SELECT experiment, uid, sum(cents) / 100.0 AS revenue, count(DISTINCT game) AS games, sum(paid) AS paid
    FROM experiments JOIN money ON epoch_us(moment) >= epoch_us(first_day::TIMESTAMP) AND epoch_us(moment) < epoch_us((last_day + 1)::TIMESTAMP)
    GROUP BY ALL
), clickers AS (
    SELECT experiment, upper(country) AS country, uid,
           CASE WHEN ab_group BETWEEN 1 AND treated_buckets THEN 'ON' WHEN ab_group BETWEEN treated_buckets + 1 AND 100 THEN 'OFF' END AS arm,
           count(*) AS clicks,
           count_if(ts_ms < epoch_ms(last_day::TIMESTAMP)) AS a_day_old,
           count_if(ts_ms < epoch_ms((last_day - 6)::TIMESTAMP)) AS a_week_old
    FROM experiments JOIN app_events ON ts_ms >= epoch_ms(first_day::TIMESTAMP) AND ts_ms < epoch_ms((last_day + 1)::TIMESTAMP)
    WHERE part_year = '2023' AND upper(country) IN ('DE', 'KR') AND event_type LIKE 'SIGNUP~_SCREEN~_%~_CLICK' ESCAPE '~'
    GROUP BY ALL
)
SELECT experiment, country, arm, count(DISTINCT uid) AS num_unique_users,
       CAST(sum(clicks * coalesce(revenue, 0)) / sum(clicks) AS DOUBLE) AS arpu,
       CAST(sum(clicks * coalesce(games, 0)) / sum(clicks) AS DOUBLE) AS anipu,
       CAST(sum(clicks * coalesce(paid, 0)) / sum(clicks) AS DOUBLE) AS aspu,
       CAST(sum(a_day_old) / sum(clicks) AS DOUBLE) AS d1_mature,
       CAST(sum(a_week_old) / sum(clicks) AS DOUBLE) AS d7_mature
FROM clickers LEFT JOIN worth USING (experiment, uid)
GROUP BY experiment, country, arm
