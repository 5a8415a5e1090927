-- The first landed copy of each item of the feed articles, with names, their types and the section of its summary.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY landed_at, page, pos) AS k
                         FROM feed_items WHERE id IS NOT NULL) WHERE k = 1 AND feed = 'articles'),
s AS (SELECT *, coalesce(summary, '') AS txt, regexp_extract_all(coalesce(summary, ''),
             '\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)*') AS spans FROM f),
n AS (SELECT *, list_filter(spans, lambda x, i: list_position(spans, x) = i) AS keywords FROM s),
k AS (SELECT id, unnest(keywords) AS name, generate_subscripts(keywords, 1) AS i FROM n),
e AS (SELECT k.id, list(coalesce(g.entity_type, 'OTHER') ORDER BY k.i) AS entities
      FROM k LEFT JOIN entity_gazetteer g ON g.name = k.name GROUP BY 1)
SELECT CAST(n.id AS VARCHAR) AS id, title, url, image_url, news_site, summary,
       TRY_CAST(nullif(trim(published_at), '') AS TIMESTAMPTZ) AS published_at,
       TRY_CAST(nullif(trim(updated_at), '') AS TIMESTAMPTZ) AS updated_at, keywords, coalesce(entities, []) AS entities,
       CASE WHEN contains(lower(txt), 'space') OR contains(lower(txt), 'nasa') THEN 'science'
            WHEN contains(lower(txt), 'technology') THEN 'technology'
            WHEN contains(lower(txt), 'government') THEN 'politics' ELSE 'general' END AS topic
FROM n LEFT JOIN e ON e.id = n.id
