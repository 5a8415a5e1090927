-- Words whose daily document count exceeds mean + 3 sd of the previous 7 zero-filled days (>= 5).
WITH f AS (SELECT article_id, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  list_distinct(regexp_extract_all(lower(coalesce(summary, '')), '[\p{L}\p{N}_]+')) AS l FROM article_facts),
lim AS (SELECT min(day) AS lo, max(day) AS hi FROM f),
cal AS (SELECT CAST(d AS DATE) AS day FROM lim, range(lim.lo, lim.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
t AS (SELECT day, unnest(l) AS token FROM f),
c AS (SELECT token, day, count(*) AS n FROM t GROUP BY 1, 2),
g AS (SELECT tk.token, cal.day, coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT token FROM c) tk CROSS JOIN cal LEFT JOIN c ON c.token = tk.token AND c.day = cal.day),
w0 AS (SELECT token, day, n,
              sum(n) OVER (PARTITION BY token ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sn,
              sum(n * n) OVER (PARTITION BY token ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sq
       FROM g),
w AS (SELECT token, day, n, sn / 7.0 AS m, sqrt((7 * sq - sn * sn) / 42.0) AS s FROM w0)
SELECT w.token, w.day, w.n::BIGINT AS doc_count, w.m::DOUBLE AS baseline_mean, w.s::DOUBLE AS baseline_std
FROM w, lim WHERE w.day >= lim.lo + INTERVAL 7 DAY AND w.n >= 5 AND w.n > w.m + 3 * w.s
