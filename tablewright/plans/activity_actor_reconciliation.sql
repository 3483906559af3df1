-- DuckDB reference for each activity actor against the account feed.
WITH a AS (
  SELECT actor.id AS actor_id, count(DISTINCT event_id) AS events, arg_max_null(actor.login, (created_at, event_id)) AS activity_login
  FROM activity_log WHERE actor.id IS NOT NULL GROUP BY 1
),
s AS (
  SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS actor_id, arg_max_null(login, (fetched_at, record_id)) AS snapshot_login
  FROM account_snapshots WHERE http_status = 200 GROUP BY 1
)
SELECT a.actor_id, events, activity_login, s.actor_id IS NOT NULL AS known, snapshot_login,
       coalesce(lower(trim(activity_login, ' ')) = lower(trim(snapshot_login, ' ')), false) AS login_agrees
FROM a LEFT JOIN s ON a.actor_id = s.actor_id
