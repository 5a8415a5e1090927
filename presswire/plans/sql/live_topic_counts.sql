-- Content messages per UTC arrival day and section topic.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_time, try(decode(payload)) AS txt FROM feed_messages),
p0 AS (SELECT message_id, publish_time, coalesce(json_valid(txt), false) AS v, txt AS raw FROM m),
p AS (SELECT message_id, publish_time, v, CASE WHEN v THEN raw END AS txt FROM p0),
q AS (SELECT message_id, publish_time, txt,
             CASE WHEN v THEN json_extract_string(txt, '$.endpoint') END AS ep,
             coalesce(json_type(txt, '$.endpoint') = 'VARCHAR' AND json_type(txt, '$.data') = 'OBJECT', false) AS ok
      FROM p),
d AS (SELECT message_id, publish_time, ok, CASE WHEN ok THEN ep END AS endpoint,
             CASE WHEN ok THEN trim(ep, '/') END AS route, txt FROM q)
SELECT date_trunc('day', publish_time AT TIME ZONE 'UTC') AS window_start,
       date_trunc('day', publish_time AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
       topic, count(*)::BIGINT AS message_count
FROM (SELECT publish_time,
             CASE WHEN contains(lower(s), 'space') OR contains(lower(s), 'nasa') THEN 'science'
                  WHEN contains(lower(s), 'technology') THEN 'technology'
                  WHEN contains(lower(s), 'government') THEN 'politics' ELSE 'general' END AS topic
      FROM (SELECT publish_time, coalesce(json_extract_string(txt, '$.data.summary'), '') AS s
            FROM d WHERE ok AND route IN ('articles', 'blogs', 'reports')))
GROUP BY 1, 2, 3
