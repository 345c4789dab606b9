-- The snapshots in order, each with the one that follows it.
SELECT
    snapshot_date,
    row_number() OVER (ORDER BY snapshot_date) AS serial,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_snapshot
FROM (SELECT DISTINCT snapshot_date FROM rolling_sales)
