-- Attempts by outcome, distinct items received and announced, per crawl run and feed.
WITH p AS (SELECT *, status = 200 AND coalesce(json_valid(body), false) AS readable FROM feed_pages),
r AS (SELECT run_id, feed, CASE WHEN readable THEN body END AS body FROM p),
ids AS (SELECT run_id, feed, count(DISTINCT item ->> 'id') AS items
        FROM (SELECT run_id, feed, unnest(json_extract(body, '$.results[*]')) AS item FROM r) GROUP BY 1, 2),
a AS (SELECT run_id, feed, max(TRY_CAST(json_extract_string(body, '$.count') AS BIGINT)) AS announced FROM r GROUP BY 1, 2),
c AS (SELECT run_id, feed, count(*) AS attempts, count(*) FILTER (status = 429) AS rate_limited,
             count(*) FILTER (status NOT IN (200, 429)) AS failed,
             count(*) FILTER (status = 200 AND NOT readable) AS unreadable FROM p GROUP BY 1, 2)
SELECT run_id, feed, attempts, rate_limited, failed, unreadable, coalesce(items, 0) AS items, announced,
       announced - coalesce(items, 0) AS missing
FROM c LEFT JOIN ids USING (run_id, feed) LEFT JOIN a USING (run_id, feed)
