-- Ten source names with the highest total visits plus total shares.
SELECT s.name AS source_name, count(*)::BIGINT AS article_count,
       sum(f.visits)::BIGINT AS total_visits, sum(f.shares)::BIGINT AS total_shares,
       (sum(f.visits) + sum(f.shares))::BIGINT AS total_impact
FROM article_facts f JOIN news_sources s ON f.source_id = s.source_id
GROUP BY s.name
ORDER BY total_impact DESC NULLS LAST, source_name
LIMIT 10
