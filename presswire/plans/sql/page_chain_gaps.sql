-- Next links of valid 200 pages that no 200 page of the same run and feed answers.
WITH l AS (SELECT run_id, feed, json_extract_string(body, '$.next') AS missing_url, min(page) AS page
           FROM feed_pages WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
             AND json_extract_string(body, '$.next') IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.run_id, l.feed, l.page::INTEGER AS page, l.missing_url FROM l
WHERE NOT EXISTS (SELECT 1 FROM feed_pages p WHERE p.run_id = l.run_id AND p.feed = l.feed
                  AND p.url = l.missing_url AND p.status = 200)
