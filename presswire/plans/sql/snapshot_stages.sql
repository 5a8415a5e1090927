-- Every raw item row under snapshot date 2025-02-28.
SELECT DATE '2025-02-28' AS snapshot_date, id, feed, title, url, image_url, news_site, summary,
       published_at, updated_at, featured, page, pos, landed_at FROM feed_items
