-- DuckDB reference for every accepted live repository row, twice.
WITH r AS (
SELECT
    TRY_CAST(trim(id, ' ') AS BIGINT) AS repositories_id,
    substring(name, 1, 255) AS name,
    substring(url, 1, 255) AS url
FROM repo_snapshots
WHERE http_status = 200
      AND (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
      AND (name IS NULL OR length(rtrim(name, ' ')) <= 255)
      AND (url IS NULL OR length(rtrim(url, ' ')) <= 255)
)
SELECT * FROM r UNION ALL SELECT * FROM r
