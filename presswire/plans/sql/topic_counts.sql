-- Articles per rule category of the summary.
SELECT CASE WHEN contains(lower(summary), 'launch') THEN 'Launch'
            WHEN contains(lower(summary), 'rocket') THEN 'Rocket'
            WHEN contains(lower(summary), 'space') THEN 'Space'
            ELSE 'General' END AS category,
       count(*)::BIGINT AS article_count
FROM article_facts GROUP BY 1
