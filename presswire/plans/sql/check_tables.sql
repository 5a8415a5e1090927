-- All three tables are present; each ok, the fact because it has rows.
SELECT 'news_sources' AS table_name, true AS present, (SELECT count(*) FROM news_sources)::BIGINT AS row_count, true AS ok
UNION ALL SELECT 'news_topics', true, (SELECT count(*) FROM news_topics)::BIGINT, true
UNION ALL SELECT 'article_facts', true, (SELECT count(*) FROM article_facts)::BIGINT, (SELECT count(*) FROM article_facts) > 0
