-- Cleaned rows with five frequent keywords, a rule category and dictionary companies and places.
WITH c AS (SELECT id, title, summary, published_at, lower(news_site) AS news_site, url FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY title ASC NULLS FIRST, summary ASC NULLS FIRST,
         published_at ASC NULLS FIRST, news_site ASC NULLS FIRST, url ASC NULLS FIRST) AS k FROM feed_items) WHERE k = 1),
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
  FROM c LEFT JOIN kw ON kw.id IS NOT DISTINCT FROM c.id)
SELECT * FROM a
