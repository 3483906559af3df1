-- DuckDB reference for declared against delivered records per fetch batch.
WITH d AS (
  SELECT batch_id, 'accounts' AS kind, count(*) AS rows, count(DISTINCT record_id) AS delivered FROM account_snapshots GROUP BY 1
  UNION ALL
  SELECT batch_id, 'repositories', count(*), count(DISTINCT record_id) FROM repo_snapshots GROUP BY 1
)
SELECT b.batch_id, b.kind, b.declared_rows, coalesce(d.delivered, 0) AS delivered_records,
       coalesce(d.rows, 0) - coalesce(d.delivered, 0) AS copies, b.finished_at IS NOT NULL AS finished,
       CASE WHEN b.declared_rows IS NULL THEN 'unreported' WHEN b.declared_rows = coalesce(d.delivered, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM fetch_batches b LEFT JOIN d ON b.batch_id = d.batch_id AND b.kind = d.kind
