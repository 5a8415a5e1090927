-- Topic-days above mean + 3 sd of the previous 7 zero-filled days (variance from exact integer sums).
WITH f AS (SELECT *, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day FROM article_facts),
lim AS (SELECT min(day) AS lo, max(day) AS hi FROM f),
cal AS (SELECT CAST(d AS DATE) AS day FROM lim, range(lim.lo, lim.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
c AS (SELECT t.name AS topic, f.day, count(*) AS n FROM f JOIN news_topics t ON f.topic_id = t.topic_id GROUP BY 1, 2),
g AS (SELECT tp.topic, cal.day, coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT topic FROM c) tp CROSS JOIN cal LEFT JOIN c ON c.topic = tp.topic AND c.day = cal.day),
w0 AS (SELECT topic, day, n,
             sum(n) OVER (PARTITION BY topic ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sn,
             sum(n * n) OVER (PARTITION BY topic ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sq
      FROM g),
w AS (SELECT topic, day, n, sn / 7.0 AS m, sqrt((7 * sq - sn * sn) / 42.0) AS s FROM w0)
SELECT w.topic, w.day, w.n::BIGINT AS article_count, w.m::DOUBLE AS baseline_mean, w.s::DOUBLE AS baseline_std
FROM w, lim WHERE w.day >= lim.lo + INTERVAL 7 DAY AND w.n > w.m + 3 * w.s
