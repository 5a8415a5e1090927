-- Landed pages to items along each chain, then cleaned (smallest row per id, NULLs first), analyzed and counted.
WITH pg_a AS (SELECT * FROM feed_pages WHERE feed IN ('articles', 'blogs', 'reports') AND status <> 429),
pg_c AS (SELECT run_id, feed, page, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body
      FROM pg_a GROUP BY 1, 2, 3),
pg_j AS (SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                     THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS nres FROM pg_c),
pg_r AS (SELECT *, row_number() OVER (PARTITION BY run_id, feed ORDER BY page) AS rn FROM pg_j WHERE nres > 0),
pg_chain AS (SELECT * FROM pg_r WHERE page = rn),
pg_it AS (SELECT run_id, feed, page, unnest(json_extract(body, '$.results[*]')) AS item,
              generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS pos FROM pg_chain),
pg_f AS (SELECT run_id, feed, page, pos, TRY_CAST(item ->> 'id' AS BIGINT) AS id,
             item ->> 'title' AS title, item ->> 'url' AS url, item ->> 'news_site' AS news_site,
             item ->> 'summary' AS summary, item ->> 'published_at' AS published_at,
             item ->> 'updated_at' AS updated_at FROM pg_it),
pi AS (SELECT run_id, feed, page::INTEGER AS page, pos::INTEGER AS pos, id, title, url, news_site, summary, published_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, feed, id ORDER BY page, pos) AS k FROM pg_f WHERE id IS NOT NULL)
WHERE k = 1),
c AS (SELECT id, title, summary, published_at, lower(news_site) AS news_site, url FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY title ASC NULLS FIRST, summary ASC NULLS FIRST,
         published_at ASC NULLS FIRST, news_site ASC NULLS FIRST, url ASC NULLS FIRST) AS k FROM pi) WHERE k = 1),
d AS (SELECT id, regexp_extract_all(lower(coalesce(summary, '')), '[\p{L}\p{N}_]+') AS l FROM c),
t AS (SELECT id, unnest(l) AS tok, generate_subscripts(l, 1) AS pos FROM d),
cn AS (SELECT id, tok, count(*) AS n, min(pos) AS p FROM t GROUP BY 1, 2),
r AS (SELECT id, tok, row_number() OVER (PARTITION BY id ORDER BY n DESC, p) AS rk FROM cn),
kw AS (SELECT id, string_agg(tok, ', ' ORDER BY rk) AS keywords FROM r WHERE rk <= 5 GROUP BY id),
a AS (SELECT c.*, coalesce(kw.keywords, '') AS keywords,
  CASE WHEN contains(lower(c.summary), 'launch') THEN 'Launch' WHEN contains(lower(c.summary), 'rocket') THEN 'Rocket'
       WHEN contains(lower(c.summary), 'space') THEN 'Space' ELSE 'General' END AS category,
  array_to_string(list_filter(['NASA', 'SpaceX', 'Boeing', 'Blue Origin'], lambda x: coalesce(contains(lower(c.summary), lower(x)), false)), ', ') AS companies,
  array_to_string(list_filter(['Florida', 'Texas', 'California', 'Mars'], lambda x: coalesce(contains(lower(c.summary), lower(x)), false)), ', ') AS places
  FROM c LEFT JOIN kw ON kw.id IS NOT DISTINCT FROM c.id),
pairs AS (SELECT 'topic_trends' AS report, category AS name FROM a
          UNION ALL SELECT 'company_mentions', unnest(string_split(companies, ', ')) FROM a
          UNION ALL SELECT 'place_mentions', unnest(string_split(places, ', ')) FROM a)
SELECT report, name, count(*)::BIGINT AS mention_count FROM pairs WHERE name <> '' GROUP BY 1, 2
