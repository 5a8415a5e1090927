-- Dense 1..N numbering by publication time, then article id.
SELECT article_id, row_number() OVER (ORDER BY published_at, article_id)::BIGINT AS row_num
FROM article_facts
