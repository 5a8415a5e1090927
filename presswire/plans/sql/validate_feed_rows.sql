-- Each raw row with its first failing rule, accepted when none fails.
WITH r AS (SELECT feed, id, url, published_at,
  CASE WHEN id IS NULL THEN 'missing_id'
       WHEN regexp_full_match(coalesce(url, ''), '\s*') THEN 'missing_url'
       WHEN NOT coalesce(feed IN ('articles', 'blogs', 'reports'), false) THEN 'bad_feed'
       WHEN NOT coalesce(regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'), false) THEN 'bad_published_at'
       WHEN NOT coalesce(regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'), true) THEN 'bad_updated_at'
  END AS reason FROM feed_items)
SELECT feed, id, url, published_at, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r
