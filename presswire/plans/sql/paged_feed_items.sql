-- Items of each run's content-feed page chain up to its first missing, failed, invalid or empty page.
WITH a AS (SELECT * FROM feed_pages WHERE feed IN ('articles', 'blogs', 'reports') AND status <> 429),
c AS (SELECT run_id, feed, page, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body
      FROM a GROUP BY 1, 2, 3),
j AS (SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                     THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS nres FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, feed ORDER BY page) AS rn FROM j WHERE nres > 0),
chain AS (SELECT * FROM r WHERE page = rn),
it AS (SELECT run_id, feed, page, unnest(json_extract(body, '$.results[*]')) AS item,
              generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS pos FROM chain),
f AS (SELECT run_id, feed, page, pos, TRY_CAST(item ->> 'id' AS BIGINT) AS id,
             item ->> 'title' AS title, item ->> 'url' AS url, item ->> 'news_site' AS news_site,
             item ->> 'summary' AS summary, item ->> 'published_at' AS published_at,
             item ->> 'updated_at' AS updated_at FROM it)
SELECT run_id, feed, page::INTEGER AS page, pos::INTEGER AS pos, id, title, url, news_site, summary, published_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, feed, id ORDER BY page, pos) AS k FROM f WHERE id IS NOT NULL)
WHERE k = 1
