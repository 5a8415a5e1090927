-- company_mentions rows of the latest backup on or before 2025-02-28.
SELECT name, mention_count, snapshot_date FROM mention_snapshots
WHERE report = 'company_mentions'
  AND snapshot_date = (SELECT max(snapshot_date) FROM mention_snapshots
                       WHERE report = 'company_mentions' AND snapshot_date <= DATE '2025-02-28')
