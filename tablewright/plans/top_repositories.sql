-- DuckDB reference for the twenty repositories with the most distinct events.
WITH c AS (
  SELECT repo.id AS repo_id, count(DISTINCT event_id) AS events,
         arg_max_null(repo.name, (created_at, event_id)) AS latest_name
  FROM activity_log WHERE repo.id IS NOT NULL GROUP BY repo.id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, repo_id) AS INTEGER) AS rank, repo_id, events, latest_name
FROM c ORDER BY events DESC, repo_id LIMIT 20
