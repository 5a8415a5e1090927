-- Star join of the fact with both dimensions.
SELECT f.article_id, s.name AS source_name, t.name AS topic_name, f.published_at,
       f.title, f.visits, f.shares
FROM article_facts f
JOIN news_sources s ON f.source_id = s.source_id
JOIN news_topics t ON f.topic_id = t.topic_id
