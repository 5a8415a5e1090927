-- Storing as ORC and reading back changes nothing.
SELECT article_id, source_id, topic_id, published_at, title, summary, url, visits, shares, front_page_duration
FROM article_facts
