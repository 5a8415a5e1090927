-- Three rule labels per article.
SELECT article_id,
  CASE WHEN contains(lower(summary), 'launch') THEN 'Launch'
       WHEN contains(lower(summary), 'rocket') THEN 'Rocket'
       WHEN contains(lower(summary), 'space') THEN 'Space' ELSE 'General' END AS category,
  CASE WHEN contains(lower(title), 'nasa') OR contains(lower(title), 'spacex')
         OR contains(lower(title), 'ciencia') OR contains(lower(title), 'investigación') THEN 'Ciencia'
       WHEN contains(lower(title), 'mercado') OR contains(lower(title), 'acciones')
         OR contains(lower(title), 'inversión') THEN 'Economía'
       WHEN contains(lower(title), 'marte') OR contains(lower(title), 'lanzamiento')
         OR contains(lower(title), 'misión') OR contains(lower(title), 'astronauta') THEN 'Exploración'
       ELSE 'Otro' END AS theme,
  CASE WHEN contains(lower(summary), 'space') OR contains(lower(summary), 'nasa') THEN 'science'
       WHEN contains(lower(summary), 'technology') THEN 'technology'
       WHEN contains(lower(summary), 'government') THEN 'politics' ELSE 'general' END AS section
FROM article_facts
