-- Share of each source's articles that falls in each topic.
WITH p AS (
  SELECT s.name AS source_name, t.name AS topic_name, count(*) AS article_count
  FROM article_facts f
  JOIN news_sources s ON f.source_id = s.source_id
  JOIN news_topics t ON f.topic_id = t.topic_id
  GROUP BY 1, 2)
SELECT source_name, topic_name, article_count::BIGINT AS article_count,
       (article_count / sum(article_count) OVER (PARTITION BY source_name))::DOUBLE AS share
FROM p
