-- DuckDB reference for repository records whose API url does not end with its full name.
SELECT record_id, id, name, url, fetched_at FROM repo_snapshots
WHERE http_status = 200 AND name IS NOT NULL AND url IS NOT NULL
  AND NOT ends_with(lower(url), '/repos/' || lower(trim(name, ' ')))
