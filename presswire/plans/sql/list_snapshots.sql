-- Backup dates with row and report counts; the greatest date is the latest.
SELECT snapshot_date, count(*)::BIGINT AS row_count, count(DISTINCT report)::BIGINT AS reports,
       snapshot_date = max(snapshot_date) OVER () AS latest
FROM mention_snapshots GROUP BY snapshot_date
