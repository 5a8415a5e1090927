-- The fact plus one row per article-message url the fact lacks (earliest message); new ids follow url order above the largest id.
SELECT article_id, url, published_at, title, summary, source_id, topic_id, visits, shares, front_page_duration
FROM (
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_time, try(decode(payload)) AS raw FROM feed_messages),
p AS (SELECT message_id, publish_time, CASE WHEN coalesce(json_valid(raw), false) THEN raw END AS txt FROM m),
a AS (SELECT * FROM p WHERE json_extract_string(txt, '$.endpoint') = '/articles' AND json_type(txt, '$.data') = 'OBJECT'),
n AS (SELECT json_extract_string(txt, '$.data.url') AS url,
             arg_min({'t': json_extract_string(txt, '$.data.title'), 's': json_extract_string(txt, '$.data.summary'),
                      'p': json_extract_string(txt, '$.data.published_at')}, (publish_time, message_id)) AS b
      FROM a WHERE json_extract_string(txt, '$.data.url') IS NOT NULL
        AND json_extract_string(txt, '$.data.url') NOT IN (SELECT url FROM article_facts WHERE url IS NOT NULL)
      GROUP BY 1)
SELECT article_id, source_id, topic_id, published_at, title, summary, url, visits, shares, front_page_duration FROM article_facts
UNION ALL
SELECT (SELECT max(article_id) FROM article_facts) + row_number() OVER (ORDER BY url), NULL::BIGINT, NULL::BIGINT, TRY_CAST(b.p AS TIMESTAMPTZ), b.t, b.s, url, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM n
)
