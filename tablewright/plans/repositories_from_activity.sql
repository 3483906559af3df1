-- DuckDB reference for repositories rows named as at each repository's latest event.
WITH l AS (
  SELECT repo.id AS repositories_id, arg_max_null(repo, (created_at, event_id)) AS r
  FROM activity_log WHERE repo.id IS NOT NULL GROUP BY repo.id
)
SELECT repositories_id, r.name AS name, r.url AS url FROM l WHERE (r.name IS NULL OR length(rtrim(r.name, ' ')) <= 255) AND (r.url IS NULL OR length(rtrim(r.url, ' ')) <= 255)
