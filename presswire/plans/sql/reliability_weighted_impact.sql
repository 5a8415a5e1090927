-- Per source: article count, total visits + shares (NULLs as 0) and that total times the reliability score.
SELECT s.name AS source_name, s.reliability_score, count(*)::BIGINT AS article_count,
       sum(coalesce(f.visits, 0) + coalesce(f.shares, 0))::BIGINT AS impact,
       (sum(coalesce(f.visits, 0) + coalesce(f.shares, 0)) * s.reliability_score)::DOUBLE AS weighted_impact
FROM article_facts f JOIN news_sources s ON f.source_id = s.source_id
GROUP BY s.name, s.reliability_score
