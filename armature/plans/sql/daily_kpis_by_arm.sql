-- Follow-up KPIs per country, arm and click day.
WITH clicks AS (
    SELECT uid, upper(country) AS country, CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date"
    FROM app_events
    WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK', 'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
      AND part_year = '2023'
      AND upper(country) IN ('DE', 'KR')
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
)
SELECT c.country, c.arm, c."date",
       CAST(COUNT(*) AS BIGINT) AS clicks,
       CAST(COUNT(DISTINCT c.uid) AS BIGINT) AS num_unique_users,
       CAST(AVG(COALESCE(i.rev, 0)) AS DOUBLE) AS arpu,
       CAST(AVG(COALESCE(i.num_installs, 0)) AS DOUBLE) AS anipu,
       CAST(AVG(COALESCE(p.spend, 0)) AS DOUBLE) AS aspu
FROM clicks c
LEFT JOIN inst i ON i.uid = c.uid
LEFT JOIN iap p ON p.uid = c.uid
GROUP BY c.country, c.arm, c."date"
