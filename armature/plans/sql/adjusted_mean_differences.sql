-- ON minus OFF means of the follow-up metrics, before and after regression on earlier active days.
WITH drawn AS (
${metric_samples}
), earlier AS (
    SELECT uid, COUNT(DISTINCT activity_date) AS days FROM user_activity
    WHERE activity_date < DATE '2023-09-13' GROUP BY uid
), members AS (
    SELECT country, metric, arm, CAST("value" AS DOUBLE) AS v, COALESCE(days, 0) AS x
    FROM drawn LEFT JOIN earlier USING (uid) WHERE arm IN ('ON', 'OFF')
), slopes AS (
    SELECT country, metric, avg(x) AS middle,
           CASE WHEN min(x) = max(x) THEN 0.0 ELSE covar_pop(v, x) / var_pop(x) END AS theta
    FROM members GROUP BY country, metric
), arms AS (
    SELECT country, metric, theta, arm, count(*) AS n, avg(v) AS raw, var_samp(v) AS raw_var,
           avg(v - theta * (x - middle)) AS adj, var_samp(v - theta * (x - middle)) AS adj_var
    FROM members JOIN slopes USING (country, metric) GROUP BY country, metric, theta, arm
), compared AS (
    SELECT a.country, a.metric, a.n AS n_a, b.n AS n_b, a.theta, a.raw - b.raw AS raw_diff,
           sqrt(a.raw_var / a.n + b.raw_var / b.n) AS raw_se, a.adj - b.adj AS diff,
           sqrt(a.adj_var / a.n + b.adj_var / b.n) AS se
    FROM arms a JOIN arms b ON a.country = b.country AND a.metric = b.metric
    WHERE a.arm = 'ON' AND b.arm = 'OFF' AND a.n > 1 AND b.n > 1
)
SELECT *, diff - 1.96 * se AS low, diff + 1.96 * se AS high FROM compared
