-- Enriched article messages under the fixed eleven-column schema.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_time, try(decode(payload)) AS txt FROM feed_messages),
p0 AS (SELECT message_id, publish_time, coalesce(json_valid(txt), false) AS v, txt AS raw FROM m),
p AS (SELECT message_id, publish_time, v, CASE WHEN v THEN raw END AS txt FROM p0),
q AS (SELECT message_id, publish_time, txt,
             CASE WHEN v THEN json_extract_string(txt, '$.endpoint') END AS ep,
             coalesce(json_type(txt, '$.endpoint') = 'VARCHAR' AND json_type(txt, '$.data') = 'OBJECT', false) AS ok
      FROM p),
d AS (SELECT message_id, publish_time, ok, CASE WHEN ok THEN ep END AS endpoint,
             CASE WHEN ok THEN trim(ep, '/') END AS route, txt FROM q),
c AS (SELECT message_id, route, json_extract_string(txt, '$.data.id') AS item_id,
             coalesce(json_extract_string(txt, '$.data.summary'), '') AS summary, txt
      FROM d WHERE ok),
r AS (SELECT *, route IN ('articles', 'blogs', 'reports') AS content,
             regexp_extract_all(summary, '\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)*') AS spans FROM c),
r2 AS (SELECT *, list_filter(spans, lambda x, i: list_position(spans, x) = i) AS kw FROM r),
k AS (SELECT message_id, unnest(kw) AS name, generate_subscripts(kw, 1) AS i FROM r2),
e AS (SELECT k.message_id, list(coalesce(g.entity_type, 'OTHER') ORDER BY k.i) AS ents
      FROM k LEFT JOIN entity_gazetteer g ON g.name = k.name GROUP BY 1),
x AS (SELECT r2.*, CASE WHEN content THEN
               CASE WHEN contains(lower(summary), 'space') OR contains(lower(summary), 'nasa') THEN 'science'
                    WHEN contains(lower(summary), 'technology') THEN 'technology'
                    WHEN contains(lower(summary), 'government') THEN 'politics' ELSE 'general' END END AS topic,
             CASE WHEN content THEN kw END AS keywords,
             CASE WHEN content THEN coalesce(e.ents, []) END AS entities
      FROM r2 LEFT JOIN e ON e.message_id = r2.message_id)
SELECT item_id AS id, json_extract_string(txt, '$.data.title') AS title, json_extract_string(txt, '$.data.url') AS url,
       json_extract_string(txt, '$.data.image_url') AS image_url, json_extract_string(txt, '$.data.news_site') AS news_site,
       json_extract_string(txt, '$.data.summary') AS summary,
       TRY_CAST(json_extract_string(txt, '$.data.published_at') AS TIMESTAMPTZ) AS published_at,
       TRY_CAST(json_extract_string(txt, '$.data.updated_at') AS TIMESTAMPTZ) AS updated_at,
       keywords, entities, topic
FROM x WHERE route = 'articles'
