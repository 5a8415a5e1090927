-- One row per id (smallest row, NULLs first), titled rows only, full UTC parse, theme of the title.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed ASC NULLS FIRST, title ASC NULLS FIRST,
         summary ASC NULLS FIRST, url ASC NULLS FIRST, image_url ASC NULLS FIRST, news_site ASC NULLS FIRST,
         published_at ASC NULLS FIRST) AS k FROM feed_items) WHERE k = 1 AND title IS NOT NULL)
SELECT id, title, news_site AS source, TRY_CAST(nullif(trim(published_at), '') AS TIMESTAMPTZ) AS published_at,
  CASE WHEN contains(lower(title), 'nasa') OR contains(lower(title), 'spacex') OR contains(lower(title), 'ciencia') OR contains(lower(title), 'investigación') THEN 'Ciencia'
       WHEN contains(lower(title), 'mercado') OR contains(lower(title), 'acciones') OR contains(lower(title), 'inversión') THEN 'Economía'
       WHEN contains(lower(title), 'marte') OR contains(lower(title), 'lanzamiento') OR contains(lower(title), 'misión') OR contains(lower(title), 'astronauta') THEN 'Exploración'
       ELSE 'Otro' END AS theme
FROM o
