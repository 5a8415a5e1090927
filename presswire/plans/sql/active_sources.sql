-- First copies of (feed, id) per outlet name as written.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY landed_at, page, pos) AS k
                         FROM feed_items WHERE id IS NOT NULL) WHERE k = 1)
SELECT news_site AS source, count(*)::BIGINT AS article_count FROM f GROUP BY 1
