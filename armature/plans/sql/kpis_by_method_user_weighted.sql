-- Follow-up KPIs per country and method among treated buckets, each user counted once.
WITH clicks AS (
    SELECT uid, upper(country) AS country, event_type, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date"
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
      AND ab_group BETWEEN 1 AND 50
      AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
), inst AS (
    SELECT uid, CAST(SUM(rev) AS DECIMAL(38, 0)) * 0.01 AS rev, COUNT(DISTINCT pid) AS num_installs
    FROM installs
    WHERE state = 2 AND DATE '1970-01-01' + CAST(floor(epoch_us(createdat) / 86400000000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
    GROUP BY uid
), iap AS (
    SELECT uid, SUM(amount) AS spend
    FROM purchases
    WHERE DATE '1970-01-01' + CAST(floor(epoch_us(purchased_at) / 86400000000.0) AS INTEGER) BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
    GROUP BY uid
), members AS (
    SELECT country, event_type, uid, COUNT(*) AS n,
           SUM(CASE WHEN "date" + 1 <= DATE '2023-09-20' THEN 1 ELSE 0 END) AS m1,
           SUM(CASE WHEN "date" + 7 <= DATE '2023-09-20' THEN 1 ELSE 0 END) AS m7
    FROM clicks
    WHERE uid IS NOT NULL
    GROUP BY country, event_type, uid
)
SELECT m.country, m.event_type,
       CAST(COUNT(*) AS BIGINT) AS num_unique_users,
       CAST(AVG(COALESCE(i.rev, 0)) AS DOUBLE) AS arpu,
       CAST(AVG(COALESCE(i.num_installs, 0)) AS DOUBLE) AS anipu,
       CAST(AVG(COALESCE(p.spend, 0)) AS DOUBLE) AS aspu,
       AVG(CAST(m.m1 AS DOUBLE) / m.n) AS d1_mature,
       AVG(CAST(m.m7 AS DOUBLE) / m.n) AS d7_mature
FROM members m
LEFT JOIN inst i ON i.uid = m.uid
LEFT JOIN iap p ON p.uid = m.uid
GROUP BY m.country, m.event_type
