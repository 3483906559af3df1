-- DuckDB reference for keys delivered more than once per feed, with their extra copies.
SELECT 'account_snapshots' AS feed, record_id AS record_key, count(*) - 1 AS copies FROM account_snapshots GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'repo_snapshots', record_id, count(*) - 1 FROM repo_snapshots GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'activity_log', event_id, count(*) - 1 FROM activity_log GROUP BY 2 HAVING count(*) > 1
