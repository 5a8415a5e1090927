-- The latest copy of each item from the first source that has it: pages, messages, landings.
WITH b AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_pages WHERE status = 200),
i AS (SELECT feed, run_id, page, fetched_at, unnest(json_extract(doc, '$.results[*]')) AS item,
             generate_subscripts(json_extract(doc, '$.results[*]'), 1) AS pos FROM b),
m0 AS (SELECT message_id, publish_time, try(decode(payload)) AS raw FROM feed_messages),
m AS (SELECT message_id, publish_time, CASE WHEN json_valid(raw) THEN raw END AS doc FROM m0),
d AS (SELECT message_id, publish_time, trim(json_extract_string(doc, '$.endpoint'), '/') AS feed, json_extract(doc, '$.data') AS item
      FROM m WHERE json_type(doc, '$.endpoint') = 'VARCHAR' AND json_type(doc, '$.data') = 'OBJECT'),
every AS (
  SELECT feed, TRY_CAST(item ->> 'id' AS BIGINT) AS id, 1 AS choice, 'pages' AS origin, fetched_at AS sent, run_id AS run, page, pos,
         '' AS message, item ->> 'title' AS title, item ->> 'url' AS url, item ->> 'news_site' AS news_site, item ->> 'summary' AS summary, item ->> 'published_at' AS published_at, item ->> 'updated_at' AS updated_at FROM i
  UNION ALL SELECT feed, TRY_CAST(item ->> 'id' AS BIGINT), 2, 'messages', publish_time, 0, 0, 0, message_id, item ->> 'title' AS title, item ->> 'url' AS url, item ->> 'news_site' AS news_site, item ->> 'summary' AS summary, item ->> 'published_at' AS published_at, item ->> 'updated_at' AS updated_at FROM d
  UNION ALL SELECT feed, id, 3, 'landings', landed_at, 0, page, pos, '', title, url, news_site, summary, published_at, updated_at FROM feed_items)
SELECT feed, id, origin, title, url, news_site, summary, published_at, updated_at FROM every WHERE id IS NOT NULL AND feed IN ('articles', 'blogs', 'reports')
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY choice, sent DESC, run DESC, page DESC, pos DESC, message DESC) = 1
