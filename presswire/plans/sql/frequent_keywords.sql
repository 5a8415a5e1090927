-- Five most frequent word tokens of each summary; ties by first occurrence.
WITH d AS (SELECT article_id, regexp_extract_all(lower(coalesce(summary, '')), '[\p{L}\p{N}_]+') AS l FROM article_facts),
t AS (SELECT article_id, unnest(l) AS tok, generate_subscripts(l, 1) AS pos FROM d),
c AS (SELECT article_id, tok, count(*) AS n, min(pos) AS p FROM t GROUP BY 1, 2),
r AS (SELECT article_id, tok, row_number() OVER (PARTITION BY article_id ORDER BY n DESC, p) AS rk FROM c)
SELECT a.article_id, coalesce(string_agg(r.tok, ', ' ORDER BY r.rk), '') AS keywords
FROM article_facts a LEFT JOIN r ON r.article_id = a.article_id AND r.rk <= 5
GROUP BY a.article_id
