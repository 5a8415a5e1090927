-- Daily articles mentioning each company.
SELECT CAST(f.published_at AT TIME ZONE 'UTC' AS DATE) AS day, c.company,
       count(*)::BIGINT AS mention_count
FROM article_facts f
JOIN (VALUES ('NASA'), ('SpaceX'), ('Boeing'), ('Blue Origin')) c(company)
  ON contains(lower(f.summary), lower(c.company))
GROUP BY 1, 2
