-- Two-sided Mann-Whitney test of ON against OFF per country, click day and metric, follow-up.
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
    SELECT c.uid, c.country, c."date", c.arm,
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
    SELECT country, "date", arm, uid, COUNT(*) AS n,
           SUM(CAST(rev AS DECIMAL(38, 9))) AS s_rev,
           SUM(CAST(num_installs AS DECIMAL(38, 9))) AS s_num_installs,
           SUM(CAST(spend AS DECIMAL(38, 9))) AS s_spend,
           SUM(CAST(is_d1_ret AS DECIMAL(38, 9))) AS s_is_d1_ret,
           SUM(CAST(is_d7_ret AS DECIMAL(38, 9))) AS s_is_d7_ret
    FROM outcome
    WHERE arm IS NOT NULL
    GROUP BY country, "date", arm, uid
), means AS (
    SELECT country, "date", arm, uid,
           CAST(CAST(sign(CAST(s_rev * 1000000000 AS HUGEINT)) * ((abs(CAST(s_rev * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS rev,
           CAST(CAST(sign(CAST(s_num_installs * 1000000000 AS HUGEINT)) * ((abs(CAST(s_num_installs * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS num_installs,
           CAST(CAST(sign(CAST(s_spend * 1000000000 AS HUGEINT)) * ((abs(CAST(s_spend * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS spend,
           CAST(CAST(sign(CAST(s_is_d1_ret * 1000000000 AS HUGEINT)) * ((abs(CAST(s_is_d1_ret * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS is_d1_ret,
           CAST(CAST(sign(CAST(s_is_d7_ret * 1000000000 AS HUGEINT)) * ((abs(CAST(s_is_d7_ret * 1000000000 AS HUGEINT)) * 2 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) AS is_d7_ret
    FROM per_user
), samples AS (
    UNPIVOT means ON rev, num_installs, spend, is_d1_ret, is_d7_ret INTO NAME metric VALUE "value"
), counts AS (
    SELECT country, "date", metric, "value",
           SUM(CASE WHEN arm = 'ON' THEN 1 ELSE 0 END) AS count_a,
           SUM(CASE WHEN arm = 'OFF' THEN 1 ELSE 0 END) AS count_b
    FROM samples
    GROUP BY country, "date", metric, "value"
), ranked AS (
    SELECT *,
           count_a + count_b AS t,
           SUM(count_a + count_b) OVER w AS cum_t,
           SUM(count_b) OVER w AS cum_b
    FROM counts
    WINDOW w AS (PARTITION BY country, "date", metric ORDER BY "value" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stats AS (
    SELECT country, "date", metric,
           CAST(SUM(count_a) AS BIGINT) AS n_a,
           CAST(SUM(count_b) AS BIGINT) AS n_b,
           CAST(SUM(count_a * (CAST(cum_b AS DOUBLE) - CAST(count_b AS DOUBLE) / 2)) AS DOUBLE) AS u,
           CAST(SUM(CAST(t AS DOUBLE) * t * t - t) AS DOUBLE) AS tie_term,
           COUNT(*) AS n_values
    FROM ranked
    GROUP BY country, "date", metric
), asym AS (
    SELECT *,
           CASE WHEN n_a = 0 OR n_b = 0 OR n_values <= 1 THEN NULL
                ELSE (abs(u - n_a * n_b / 2.0) - 0.5)
                     / sqrt(n_a * n_b / 12.0 * (n_a + n_b + 1 - tie_term / ((n_a + n_b) * (n_a + n_b - 1.0))))
           END AS z
    FROM stats
), asym_p AS (
    -- erfc(z / sqrt 2): power series below z = 3, Laplace's continued fraction above
    SELECT *,
           CASE WHEN n_a = 0 OR n_b = 0 THEN NULL
                WHEN n_values <= 1 THEN 1.0
                WHEN z <= 0 THEN 1.0
                WHEN z < 3 THEN least(1.0, 1 - sqrt(2 / pi()) * exp(-z * z / 2) * z * list_reduce(list_concat([1.0::DOUBLE], list_transform(range(30, 0, -1), lambda j: j::DOUBLE)), lambda acc, j: 1 + z * z / (2 * j + 1) * acc))
                ELSE least(1.0, sqrt(2 / pi()) * exp(-z * z / 2) / list_reduce(list_concat([z], list_transform(range(40, 0, -1), lambda j: j::DOUBLE)), lambda acc, j: z + j / acc))
           END AS p_asymptotic,
           (n_a > 0 AND n_b > 0 AND least(n_a, n_b) <= 8 AND n_values = n_a + n_b) AS is_exact
    FROM asym
), exact_cells AS (
    SELECT country, "date", metric, least(n_a, n_b) AS m, greatest(n_a, n_b) AS n,
           CAST(floor(least(u, n_a * n_b - u)) AS INTEGER) AS k
    FROM asym_p
    WHERE is_exact
), poly AS (
    -- coefficients up to q^k of prod_(i=1..m) (1 - q^(n+i)) / (1 - q^i)
    SELECT country, "date", metric, 0 AS i, list_transform(range(k + 1), lambda j: CASE WHEN j = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS coef
    FROM exact_cells
    UNION ALL
    SELECT p.country, p."date", p.metric, p.i + 1,
           list_transform(range(x.k + 1), lambda j: list_sum(list_transform(range(0, j // (p.i + 1) + 1), lambda t:
               p.coef[j - t * (p.i + 1) + 1]
               - CASE WHEN j - t * (p.i + 1) >= x.n + p.i + 1 THEN p.coef[j - t * (p.i + 1) - (x.n + p.i + 1) + 1] ELSE 0 END)))
    FROM poly p
    JOIN exact_cells x ON x.country = p.country AND x."date" = p."date" AND x.metric = p.metric
    WHERE p.i < x.m
), exact_p AS (
    SELECT x.country, x."date", x.metric,
           least(1.0, 2 * list_sum(p.coef)
                 / list_reduce(list_concat([1.0::DOUBLE], list_transform(range(1, x.m + 1), lambda i: (x.n + i) / i::DOUBLE)), lambda a, b: a * b)) AS p_exact
    FROM exact_cells x
    JOIN poly p ON x.country = p.country AND x."date" = p."date" AND x.metric = p.metric AND p.i = x.m
), tests AS (
    SELECT a.*, e.p_exact,
           CASE WHEN a.n_a = 0 OR a.n_b = 0 THEN NULL WHEN a.is_exact THEN e.p_exact ELSE a.p_asymptotic END AS p_value,
           CASE WHEN a.n_a = 0 OR a.n_b = 0 THEN 'none' WHEN a.is_exact THEN 'exact' ELSE 'asymptotic' END AS method
    FROM asym_p a
    LEFT JOIN exact_p e ON e.country = a.country AND e."date" = a."date" AND e.metric = a.metric
)
SELECT country, "date", metric, n_a, n_b, u, p_value
FROM tests
