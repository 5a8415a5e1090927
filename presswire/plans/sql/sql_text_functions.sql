-- Keywords, category and dictionary entities of each summary.
WITH d AS (SELECT article_id, regexp_extract_all(lower(coalesce(summary, '')), '[\p{L}\p{N}_]+') AS l FROM article_facts),
t AS (SELECT article_id, unnest(l) AS tok, generate_subscripts(l, 1) AS pos FROM d),
c AS (SELECT article_id, tok, count(*) AS n, min(pos) AS p FROM t GROUP BY 1, 2),
r AS (SELECT article_id, tok, row_number() OVER (PARTITION BY article_id ORDER BY n DESC, p) AS rk FROM c),
k AS (SELECT a.article_id, coalesce(string_agg(r.tok, ', ' ORDER BY r.rk), '') AS keywords
      FROM article_facts a LEFT JOIN r ON r.article_id = a.article_id AND r.rk <= 5 GROUP BY a.article_id)
SELECT f.article_id, k.keywords,
  CASE WHEN contains(lower(f.summary), 'launch') THEN 'Launch'
       WHEN contains(lower(f.summary), 'rocket') THEN 'Rocket'
       WHEN contains(lower(f.summary), 'space') THEN 'Space' ELSE 'General' END AS category,
  array_to_string(list_filter(['NASA', 'SpaceX', 'Boeing', 'Blue Origin'], lambda x: coalesce(contains(lower(f.summary), lower(x)), false)), ', ') AS companies,
  array_to_string(list_filter(['Florida', 'Texas', 'California', 'Mars'], lambda x: coalesce(contains(lower(f.summary), lower(x)), false)), ', ') AS places
FROM article_facts f JOIN k ON k.article_id = f.article_id
