-- Articles whose lower-cased summary holds each place's lower-cased name.
SELECT c.place, count(*)::BIGINT AS mention_count
FROM article_facts f
JOIN (VALUES ('Florida'), ('Texas'), ('California'), ('Mars')) c(place)
  ON contains(lower(f.summary), lower(c.place))
GROUP BY 1
