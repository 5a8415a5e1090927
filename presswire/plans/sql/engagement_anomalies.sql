-- Daily visits against a least-squares line over 2024-09-01..2025-02-28; flag |residual| > 3 sd.
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', DATE '2025-03-01', INTERVAL 1 DAY) r(d)),
v AS (SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(visits) AS v FROM article_facts GROUP BY 1),
s AS (SELECT cal.day, coalesce(v.v, 0)::BIGINT AS total_visits, (cal.day - DATE '2024-09-01')::DOUBLE AS t
      FROM cal LEFT JOIN v ON v.day = cal.day),
fit AS (SELECT regr_intercept(total_visits, t) AS a, regr_slope(total_visits, t) AS b FROM s),
r AS (SELECT day, total_visits, a + b * t AS fitted, total_visits - (a + b * t) AS residual FROM s, fit),
sd AS (SELECT stddev_samp(residual) AS sd FROM r)
SELECT day, total_visits, fitted, residual, coalesce(abs(residual) > 3 * sd, false) AS anomaly FROM r, sd
