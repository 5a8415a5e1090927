-- Fact rows published on 2025-02-28 (UTC).
SELECT DATE '2025-02-28' AS day,
       count(*) FILTER (WHERE CAST(published_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-02-28')::BIGINT AS article_count
FROM article_facts
