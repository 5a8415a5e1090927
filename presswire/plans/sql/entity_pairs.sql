-- Pairs of gazetteer names whose words both occur in a summary, each in a row.
WITH g AS (SELECT name, entity_type, ' ' || array_to_string(regexp_extract_all(lower(name), '[\p{L}\p{N}_]+'), ' ') || ' ' AS words
           FROM entity_gazetteer),
a AS (SELECT article_id, ' ' || array_to_string(regexp_extract_all(lower(summary), '[\p{L}\p{N}_]+'), ' ') || ' ' AS words
      FROM article_facts),
n AS (SELECT a.article_id, g.name, g.entity_type FROM a JOIN g ON length(g.words) > 2 AND contains(a.words, g.words))
SELECT x.name AS name_a, x.entity_type AS type_a, y.name AS name_b, y.entity_type AS type_b, count(*) AS article_count
FROM n x JOIN n y ON x.article_id = y.article_id AND x.name < y.name GROUP BY 1, 2, 3, 4
