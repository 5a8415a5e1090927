-- First copies of (feed, id) per UTC publication day label.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY landed_at, page, pos) AS k
                         FROM feed_items WHERE id IS NOT NULL) WHERE k = 1)
SELECT strftime(TRY_CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(*)::BIGINT AS article_count
FROM f GROUP BY 1
