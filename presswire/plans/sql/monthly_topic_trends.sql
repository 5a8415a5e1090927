-- Articles per yyyy-MM month and topic name.
SELECT strftime(f.published_at AT TIME ZONE 'UTC', '%Y-%m') AS month, t.name AS topic_name,
       count(*)::BIGINT AS article_count
FROM article_facts f JOIN news_topics t ON f.topic_id = t.topic_id
GROUP BY 1, 2
