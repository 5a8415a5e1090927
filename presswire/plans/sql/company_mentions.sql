-- Articles whose lower-cased summary holds each company's lower-cased name.
SELECT c.company, count(*)::BIGINT AS mention_count
FROM article_facts f
JOIN (VALUES ('NASA'), ('SpaceX'), ('Boeing'), ('Blue Origin')) c(company)
  ON contains(lower(f.summary), lower(c.company))
GROUP BY 1
