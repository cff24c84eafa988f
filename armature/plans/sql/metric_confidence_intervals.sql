-- Per-user follow-up metric means per country, arm and metric with a 95% normal interval.
WITH RECURSIVE clicks AS (
    SELECT DISTINCT uid, upper(country) AS country, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS "date", CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm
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
), last_active AS (
    SELECT uid, MAX(activity_date) AS last_day FROM user_activity GROUP BY uid
), outcome AS (
    SELECT c.uid, c.country, c.arm,
           COALESCE(i.rev, 0) AS rev,
           COALESCE(i.num_installs, 0) AS num_installs,
           COALESCE(p.spend, 0) AS spend,
           CASE WHEN c."date" + 1 <= l.last_day THEN 1 ELSE 0 END AS is_d1_ret,
           CASE WHEN c."date" + 7 <= l.last_day THEN 1 ELSE 0 END AS is_d7_ret
    FROM clicks c
    LEFT JOIN inst i ON i.uid = c.uid
    LEFT JOIN iap p ON p.uid = c.uid
    LEFT JOIN last_active l ON l.uid = c.uid
), per_user AS (
    SELECT country, arm, uid, COUNT(*) AS n,
           SUM(CAST(rev AS DECIMAL(38, 9))) AS s_rev,
           SUM(CAST(num_installs AS DECIMAL(38, 9))) AS s_num_installs,
           SUM(CAST(spend AS DECIMAL(38, 9))) AS s_spend,
           SUM(CAST(is_d1_ret AS DECIMAL(38, 9))) AS s_is_d1_ret,
           SUM(CAST(is_d7_ret AS DECIMAL(38, 9))) AS s_is_d7_ret
    FROM outcome
    WHERE arm IS NOT NULL
    GROUP BY country, arm, uid
), means AS (
    SELECT country, arm, uid,
           CAST(CAST(sign(CAST(s_rev * 1000000000 AS HUGEINT)) * ((abs(CAST(s_rev * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS rev,
           CAST(CAST(sign(CAST(s_num_installs * 1000000000 AS HUGEINT)) * ((abs(CAST(s_num_installs * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS num_installs,
           CAST(CAST(sign(CAST(s_spend * 1000000000 AS HUGEINT)) * ((abs(CAST(s_spend * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS spend,
           CAST(CAST(sign(CAST(s_is_d1_ret * 1000000000 AS HUGEINT)) * ((abs(CAST(s_is_d1_ret * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS is_d1_ret,
           CAST(CAST(sign(CAST(s_is_d7_ret * 1000000000 AS HUGEINT)) * ((abs(CAST(s_is_d7_ret * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS is_d7_ret
    FROM per_user
), samples AS (
    UNPIVOT means ON rev, num_installs, spend, is_d1_ret, is_d7_ret INTO NAME metric VALUE "value"
)
SELECT country, arm, metric, n, mean, std,
       mean - 1.959963984540054 * std / sqrt(n) AS ci_low,
       mean + 1.959963984540054 * std / sqrt(n) AS ci_high
FROM (
    SELECT country, arm, metric,
           CAST(COUNT(*) AS BIGINT) AS n,
           AVG(CAST("value" AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST("value" AS DOUBLE)) AS std
    FROM samples
    GROUP BY country, arm, metric
)
