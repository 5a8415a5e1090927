-- Mean and sample deviation of visits and shares.
SELECT avg(visits)::DOUBLE AS avg_visits, stddev_samp(visits)::DOUBLE AS std_visits,
       avg(shares)::DOUBLE AS avg_shares, stddev_samp(shares)::DOUBLE AS std_shares
FROM article_facts
