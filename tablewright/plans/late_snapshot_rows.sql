-- DuckDB reference for snapshot records fetched before their batch started.
WITH r AS (
  SELECT DISTINCT ON (record_id) 'account_snapshots' AS feed, record_id, batch_id, fetched_at FROM account_snapshots
  UNION ALL
  SELECT DISTINCT ON (record_id) 'repo_snapshots', record_id, batch_id, fetched_at FROM repo_snapshots
)
SELECT feed, record_id, r.batch_id, fetched_at, started_at,
       (epoch_us(started_at) - epoch_us(fetched_at)) / 1000000.0 AS lag_seconds
FROM r JOIN fetch_batches b ON r.batch_id = b.batch_id WHERE fetched_at < started_at
