-- Articles per topic category between 2025-01-01 00:00 and 2025-01-31 00:00 UTC.
SELECT t.category, count(*)::BIGINT AS article_count
FROM article_facts f JOIN news_topics t ON f.topic_id = t.topic_id
WHERE (f.published_at AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-31 00:00:00'
GROUP BY 1
