-- Outlet names (lower-cased) and title themes missing from the dimensions, numbered above each largest id in name order.
WITH s AS (SELECT DISTINCT lower(news_site) AS name FROM feed_items WHERE news_site IS NOT NULL),
t AS (SELECT DISTINCT CASE WHEN contains(lower(title), 'nasa') OR contains(lower(title), 'spacex') OR contains(lower(title), 'ciencia') OR contains(lower(title), 'investigación') THEN 'Ciencia'
            WHEN contains(lower(title), 'mercado') OR contains(lower(title), 'acciones') OR contains(lower(title), 'inversión') THEN 'Economía'
            WHEN contains(lower(title), 'marte') OR contains(lower(title), 'lanzamiento') OR contains(lower(title), 'misión') OR contains(lower(title), 'astronauta') THEN 'Exploración'
            ELSE 'Otro' END AS name FROM feed_items)
SELECT 'source' AS dimension, name, (SELECT max(source_id) FROM news_sources) + row_number() OVER (ORDER BY name) AS id
FROM s WHERE name NOT IN (SELECT name FROM news_sources)
UNION ALL
SELECT 'topic', name, (SELECT max(topic_id) FROM news_topics) + row_number() OVER (ORDER BY name)
FROM t WHERE name NOT IN (SELECT name FROM news_topics)
