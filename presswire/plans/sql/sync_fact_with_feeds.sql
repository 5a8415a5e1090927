-- The fact's first row of each url, with the latest non-empty title and summary of the feeds.
WITH t AS (SELECT url, title FROM feed_items WHERE title <> ''
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY landed_at DESC, page DESC, pos DESC, title DESC) = 1),
s AS (SELECT url, summary FROM feed_items WHERE summary <> ''
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY landed_at DESC, page DESC, pos DESC, summary DESC) = 1),
f AS (SELECT * FROM article_facts QUALIFY row_number() OVER (PARTITION BY url ORDER BY article_id) = 1)
SELECT article_id, source_id, topic_id, published_at, coalesce(t.title, f.title) AS title,
       coalesce(s.summary, f.summary) AS summary, f.url, visits, shares, front_page_duration
FROM f LEFT JOIN t ON t.url = f.url LEFT JOIN s ON s.url = f.url
