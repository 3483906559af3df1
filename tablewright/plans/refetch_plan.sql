-- DuckDB reference for accounts and repositories whose last fetch is missing or outdated.
WITH e AS (
  SELECT DISTINCT 'accounts' AS kind, event_id, created_at, actor.id AS id, actor.login AS name FROM activity_log WHERE actor.id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'repositories', event_id, created_at, repo.id, repo.name FROM activity_log WHERE repo.id IS NOT NULL
),
f AS (
  SELECT 'accounts' AS kind, id, login AS fetched_name, fetched_at, record_id, http_status FROM account_snapshots
  UNION ALL
  SELECT 'repositories', id, name, fetched_at, record_id, http_status FROM repo_snapshots
),
l AS (
  SELECT kind, TRY_CAST(trim(id, ' ') AS BIGINT) AS id, fetched_name, fetched_at, http_status FROM f
  WHERE regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, TRY_CAST(trim(id, ' ') AS BIGINT) ORDER BY fetched_at DESC, record_id DESC) = 1
),
n AS (
  SELECT kind, id, any_value(fetched_at) AS last_fetched_at, any_value(http_status) AS http_status, any_value(fetched_name) AS fetched_name,
    count(*) FILTER (fetched_at IS NULL OR created_at > fetched_at) AS newer_events,
    arg_max(name, (created_at, event_id)) FILTER (name IS NOT NULL AND (fetched_at IS NULL OR created_at > fetched_at)) AS name
  FROM e LEFT JOIN l USING (kind, id) GROUP BY kind, id
),
r AS (
  SELECT *, CASE WHEN last_fetched_at IS NULL THEN 'missing'
    WHEN http_status = 404 THEN CASE WHEN newer_events > 0 THEN 'returned' END
    WHEN name IS NOT NULL AND lower(trim(name, ' ')) IS DISTINCT FROM lower(trim(fetched_name, ' ')) THEN 'renamed' END AS reason
  FROM n
)
SELECT kind, id, reason, last_fetched_at, newer_events FROM r WHERE reason IS NOT NULL
