-- Runs of equal title and summary per feed item in order of landing, each current until the next starts.
WITH o AS (SELECT feed, id, title, summary, landed_at, row_number() OVER w AS k,
                  lag(title) OVER w IS DISTINCT FROM title OR lag(summary) OVER w IS DISTINCT FROM summary AS changed
           FROM feed_items WHERE id IS NOT NULL
           WINDOW w AS (PARTITION BY feed, id ORDER BY landed_at, page, pos, title NULLS FIRST, summary NULLS FIRST)),
v AS (SELECT * FROM o WHERE k = 1 OR changed)
SELECT feed, id, row_number() OVER w AS version, title, summary, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY feed, id ORDER BY k)
