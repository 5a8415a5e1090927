-- Linear fit over zero-filled daily counts 2025-02-01..2025-02-28 per topic; forecast 7 days.
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-02-01', DATE '2025-03-01', INTERVAL 1 DAY) r(d)),
c AS (SELECT t.name AS topic, CAST(f.published_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
      FROM article_facts f JOIN news_topics t ON f.topic_id = t.topic_id
      WHERE CAST(f.published_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
      GROUP BY 1, 2),
g AS (SELECT tp.topic, cal.day, coalesce(c.n, 0)::DOUBLE AS n, (cal.day - DATE '2025-02-01')::DOUBLE AS t
      FROM (SELECT DISTINCT topic FROM c) tp CROSS JOIN cal LEFT JOIN c ON c.topic = tp.topic AND c.day = cal.day),
fit AS (SELECT topic, regr_intercept(n, t) AS a, regr_slope(n, t) AS b FROM g GROUP BY topic)
SELECT topic, CAST(DATE '2025-02-01' + CAST(h AS INTEGER) AS DATE) AS day, (a + b * h)::DOUBLE AS forecast
FROM fit CROSS JOIN range(28, 35) r(h)
