-- Articles per theme on the publication days of the items that first landed on 2025-02-28.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY landed_at, page, pos) AS k
                         FROM feed_items WHERE id IS NOT NULL) WHERE k = 1 AND landed_at < TIMESTAMP '2025-03-01'),
i AS (SELECT CAST(TRY_CAST(nullif(trim(published_at), '') AS TIMESTAMPTZ) AS DATE) AS day, landed_at >= TIMESTAMP '2025-02-28' AS new,
             CASE WHEN contains(lower(title), 'nasa') OR contains(lower(title), 'spacex')
                    OR contains(lower(title), 'ciencia') OR contains(lower(title), 'investigación') THEN 'Ciencia'
                  WHEN contains(lower(title), 'mercado') OR contains(lower(title), 'acciones')
                    OR contains(lower(title), 'inversión') THEN 'Economía'
                  WHEN contains(lower(title), 'marte') OR contains(lower(title), 'lanzamiento')
                    OR contains(lower(title), 'misión') OR contains(lower(title), 'astronauta') THEN 'Exploración'
                  ELSE 'Otro' END AS topic FROM f)
SELECT day, topic, count(*) AS article_count, count(*) FILTER (new) AS added
FROM i WHERE day IN (SELECT day FROM i WHERE new) GROUP BY 1, 2
