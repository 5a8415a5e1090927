-- Articles, visits and shares for every combination of month, source and topic filters.
SELECT strftime(published_at, '%Y-%m') AS month, s.name AS source_name, t.name AS topic_name, count(*) AS article_count,
       sum(visits)::BIGINT AS total_visits, sum(shares)::BIGINT AS total_shares
FROM article_facts JOIN news_sources s USING (source_id) JOIN news_topics t USING (topic_id)
GROUP BY CUBE (1, 2, 3)
