-- Matched lexicon tokens of title then summary, and their mean score.
WITH d AS (SELECT article_id, list_concat(regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}_]+'),
                                          regexp_extract_all(lower(coalesce(summary, '')), '[\p{L}\p{N}_]+')) AS l FROM article_facts),
t AS (SELECT article_id, unnest(l) AS tok FROM d),
m AS (SELECT t.article_id, count(*) AS matched, avg(s.score) AS sentiment FROM t JOIN sentiment_terms s ON s.term = t.tok GROUP BY 1)
SELECT a.article_id, coalesce(m.matched, 0)::BIGINT AS matched, m.sentiment::DOUBLE AS sentiment
FROM article_facts a LEFT JOIN m ON m.article_id = a.article_id
