-- DuckDB reference for activity repositories that no repository snapshot has.
WITH c AS (
  SELECT repo.id AS repo_id, count(DISTINCT event_id) AS events,
         arg_max_null(repo.name, (created_at, event_id)) AS latest_name
  FROM activity_log WHERE repo.id IS NOT NULL GROUP BY repo.id
),
f AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS repo_id FROM repo_snapshots)
SELECT * FROM c WHERE repo_id NOT IN (SELECT repo_id FROM f WHERE repo_id IS NOT NULL)
