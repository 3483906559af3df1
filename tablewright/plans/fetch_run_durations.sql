-- DuckDB reference for duration and delivery rate of every fetch run.
WITH d AS (
  SELECT batch_id, 'accounts' AS kind, count(DISTINCT record_id) AS records FROM account_snapshots GROUP BY 1
  UNION ALL
  SELECT batch_id, 'repositories', count(DISTINCT record_id) FROM repo_snapshots GROUP BY 1
),
b AS (SELECT batch_id, kind, (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS run_seconds FROM fetch_batches)
SELECT b.batch_id, b.kind, run_seconds, coalesce(records, 0) AS records,
       CASE WHEN run_seconds > 0 THEN coalesce(records, 0) / run_seconds END AS records_per_second
FROM b LEFT JOIN d ON b.batch_id = d.batch_id AND b.kind = d.kind
