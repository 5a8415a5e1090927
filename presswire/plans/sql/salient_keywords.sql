-- Names that make up more than a tenth of a summary's name-span occurrences.
WITH d AS (SELECT article_id, regexp_extract_all(summary, '\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)*') AS l FROM article_facts WHERE length(summary) > 0),
s AS (SELECT article_id, len(l) AS total, unnest(l) AS name FROM d),
c AS (SELECT article_id, name, count(*) / any_value(total) AS salience FROM s GROUP BY 1, 2)
SELECT c.article_id, c.name, coalesce(g.entity_type, 'OTHER') AS entity_type, c.salience::DOUBLE AS salience
FROM c LEFT JOIN entity_gazetteer g ON g.name = c.name WHERE c.salience > 0.1
