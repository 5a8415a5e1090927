-- The fact with its UTC publication day as the partition column.
SELECT article_id, source_id, topic_id, published_at, title, summary, url, visits, shares, front_page_duration,
       CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS published_date
FROM article_facts
