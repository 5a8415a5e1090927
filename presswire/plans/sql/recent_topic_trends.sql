-- Articles per topic name and UTC day, for days on or after 2025-02-21.
SELECT t.name AS topic, CAST(f.published_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS article_count
FROM article_facts f JOIN news_topics t ON f.topic_id = t.topic_id
WHERE CAST(f.published_at AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-02-28' - INTERVAL 7 DAY
GROUP BY 1, 2
