-- First landed copy of each (feed, id).
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY landed_at, page, pos) AS k
                         FROM feed_items WHERE id IS NOT NULL) WHERE k = 1)
SELECT feed, id, landed_at, title, url, news_site, summary, published_at FROM f
