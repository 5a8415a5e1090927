-- The fact unchanged plus one row per unseen url (earliest landed copy); new ids follow url order above the largest id.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY landed_at, page, pos,
                title ASC NULLS FIRST, summary ASC NULLS FIRST, published_at ASC NULLS FIRST, news_site ASC NULLS FIRST) AS k
             FROM feed_items WHERE url IS NOT NULL) WHERE k = 1),
n AS (SELECT * FROM f WHERE url NOT IN (SELECT url FROM article_facts WHERE url IS NOT NULL))
SELECT article_id, url, published_at, title, summary, source_id, topic_id, visits, shares, front_page_duration FROM article_facts
UNION ALL
SELECT (SELECT max(article_id) FROM article_facts) + row_number() OVER (ORDER BY url), url,
       TRY_CAST(nullif(trim(published_at), '') AS TIMESTAMPTZ), title, summary,
       NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
FROM n
