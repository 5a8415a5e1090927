-- Fact rows appended for unseen urls: source by lower-cased outlet (new names numbered above the largest id, in name order), topic by title theme.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY landed_at, page, pos,
                title ASC NULLS FIRST, summary ASC NULLS FIRST, published_at ASC NULLS FIRST, news_site ASC NULLS FIRST) AS k
             FROM feed_items WHERE url IS NOT NULL) WHERE k = 1),
n AS (SELECT * FROM f WHERE url NOT IN (SELECT url FROM article_facts WHERE url IS NOT NULL)),
seen AS (SELECT DISTINCT lower(news_site) AS name FROM n WHERE news_site IS NOT NULL),
newsrc AS (SELECT name, (SELECT max(source_id) FROM news_sources) + row_number() OVER (ORDER BY name) AS source_id
           FROM seen WHERE name NOT IN (SELECT name FROM news_sources)),
src AS (SELECT name, source_id FROM news_sources UNION ALL SELECT name, source_id FROM newsrc),
rows AS (SELECT (SELECT max(article_id) FROM article_facts) + row_number() OVER (ORDER BY url) AS article_id,
                n.*, CASE WHEN contains(lower(title), 'nasa') OR contains(lower(title), 'spacex') OR contains(lower(title), 'ciencia') OR contains(lower(title), 'investigación') THEN 'Ciencia'
            WHEN contains(lower(title), 'mercado') OR contains(lower(title), 'acciones') OR contains(lower(title), 'inversión') THEN 'Economía'
            WHEN contains(lower(title), 'marte') OR contains(lower(title), 'lanzamiento') OR contains(lower(title), 'misión') OR contains(lower(title), 'astronauta') THEN 'Exploración'
            ELSE 'Otro' END AS theme FROM n)
SELECT r.article_id, s.source_id, t.topic_id, TRY_CAST(nullif(trim(r.published_at), '') AS TIMESTAMPTZ) AS published_at,
       r.title, r.summary, r.url, NULL::BIGINT AS visits, NULL::BIGINT AS shares
FROM rows r LEFT JOIN src s ON s.name = lower(r.news_site) LEFT JOIN news_topics t ON t.name = r.theme
