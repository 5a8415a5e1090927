-- Exported CSV read back: every value unchanged, except that an empty title or summary comes back NULL.
SELECT article_id, source_id, topic_id, published_at, nullif(title, '') AS title, nullif(summary, '') AS summary,
       url, visits, shares, front_page_duration
FROM article_facts
