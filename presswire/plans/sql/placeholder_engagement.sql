-- Placeholders from 15 hex digits of md5 of a salted url: visits mod 1000, shares mod 500.
SELECT article_id, url,
       CASE WHEN url IS NOT NULL THEN ('0x' || substr(md5('visits:' || url), 1, 15))::BIGINT % 1000 END AS placeholder_visits,
       CASE WHEN url IS NOT NULL THEN ('0x' || substr(md5('shares:' || url), 1, 15))::BIGINT % 500 END AS placeholder_shares
FROM article_facts
