-- Keys found in their dimension stay; others are looked up by outlet name, and by title or theme.
WITH s AS (SELECT name, min(source_id) AS id FROM news_sources GROUP BY 1),
t AS (SELECT name, min(topic_id) AS id FROM news_topics GROUP BY 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY landed_at, page, pos, news_site ASC NULLS FIRST) AS k
                     FROM feed_items WHERE url IS NOT NULL) WHERE k = 1),
a AS (SELECT *, CASE WHEN contains(lower(title), 'nasa') OR contains(lower(title), 'spacex')
         OR contains(lower(title), 'ciencia') OR contains(lower(title), 'investigación') THEN 'Ciencia'
       WHEN contains(lower(title), 'mercado') OR contains(lower(title), 'acciones')
         OR contains(lower(title), 'inversión') THEN 'Economía'
       WHEN contains(lower(title), 'marte') OR contains(lower(title), 'lanzamiento')
         OR contains(lower(title), 'misión') OR contains(lower(title), 'astronauta') THEN 'Exploración'
       ELSE 'Otro' END AS theme FROM article_facts)
SELECT a.article_id,
       CASE WHEN a.source_id IN (SELECT source_id FROM news_sources) THEN a.source_id ELSE coalesce(s.id, a.source_id) END AS source_id,
       CASE WHEN a.topic_id IN (SELECT topic_id FROM news_topics) THEN a.topic_id
            ELSE coalesce(by_title.id, by_theme.id, a.topic_id) END AS topic_id
FROM a LEFT JOIN f ON f.url = a.url LEFT JOIN s ON s.name = lower(f.news_site)
LEFT JOIN t by_title ON by_title.name = a.title LEFT JOIN t by_theme ON by_theme.name = a.theme
