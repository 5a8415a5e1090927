-- Per-article z-scores against statistics over all articles.
WITH s AS (SELECT avg(visits) AS av, stddev_samp(visits) AS sv,
                  avg(shares) AS ash, stddev_samp(shares) AS ss FROM article_facts)
SELECT f.article_id,
       CASE WHEN s.sv <> 0 THEN (f.visits - s.av) / s.sv END::DOUBLE AS visits_z,
       CASE WHEN s.ss <> 0 THEN (f.shares - s.ash) / s.ss END::DOUBLE AS shares_z
FROM article_facts f CROSS JOIN s
