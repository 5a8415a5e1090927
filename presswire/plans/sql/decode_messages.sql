-- One row per distinct message id: endpoint, route (endpoint without outer '/') and corrupt flag.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_time, try(decode(payload)) AS txt FROM feed_messages),
p0 AS (SELECT message_id, publish_time, coalesce(json_valid(txt), false) AS v, txt AS raw FROM m),
p AS (SELECT message_id, publish_time, v, CASE WHEN v THEN raw END AS txt FROM p0),
q AS (SELECT message_id, publish_time, txt,
             CASE WHEN v THEN json_extract_string(txt, '$.endpoint') END AS ep,
             coalesce(json_type(txt, '$.endpoint') = 'VARCHAR' AND json_type(txt, '$.data') = 'OBJECT', false) AS ok
      FROM p),
d AS (SELECT message_id, publish_time, ok, CASE WHEN ok THEN ep END AS endpoint,
             CASE WHEN ok THEN trim(ep, '/') END AS route, txt FROM q)
SELECT message_id, publish_time, endpoint, route, NOT ok AS corrupt FROM d
