-- DuckDB reference for sessions of activity: a pause of over 30 minutes begins a new one.
WITH e AS (SELECT DISTINCT event_id, actor.id AS actor_id, repo.id AS repo_id, created_at FROM activity_log WHERE actor.id IS NOT NULL),
g AS (
  SELECT *, created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at, event_id) AS pause FROM e
),
s AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER (PARTITION BY actor_id ORDER BY created_at, event_id) AS session FROM g
)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events, count(DISTINCT repo_id) AS repos
FROM s GROUP BY actor_id, session
