-- One row per item id across feeds (the smallest row, NULLs first), outlet lower-cased.
WITH c AS (SELECT id, title, summary, published_at, lower(news_site) AS news_site, url FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY title ASC NULLS FIRST, summary ASC NULLS FIRST,
         published_at ASC NULLS FIRST, news_site ASC NULLS FIRST, url ASC NULLS FIRST) AS k FROM feed_items) WHERE k = 1)
SELECT * FROM c
