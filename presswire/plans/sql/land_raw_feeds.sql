-- Landing and reading back changes nothing: the raw rows, projected.
SELECT feed, id, title, url, image_url, news_site, summary, published_at, updated_at, featured FROM feed_items
