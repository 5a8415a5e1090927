-- Per UTC day: count, leading topic and source (ties by name), change from the day before.
WITH f AS (SELECT *, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day FROM article_facts),
d AS (SELECT day, count(*) AS n FROM f GROUP BY day),
tt AS (SELECT f.day, t.name, count(*) AS n FROM f JOIN news_topics t ON f.topic_id = t.topic_id GROUP BY 1, 2),
ts AS (SELECT f.day, s.name, count(*) AS n FROM f JOIN news_sources s ON f.source_id = s.source_id GROUP BY 1, 2),
bt AS (SELECT day, arg_min(name, (-n, name)) AS top_topic FROM tt GROUP BY day),
bs AS (SELECT day, arg_min(name, (-n, name)) AS top_source FROM ts GROUP BY day)
SELECT d.day, d.n::BIGINT AS article_count, bt.top_topic, bs.top_source,
       (d.n - coalesce(p.n, 0))::BIGINT AS change
FROM d LEFT JOIN bt ON bt.day = d.day LEFT JOIN bs ON bs.day = d.day
LEFT JOIN d p ON p.day = d.day - INTERVAL 1 DAY
