-- DuckDB reference for each repository's latest accepted snapshot, 404 winners left out.
-- Value rules: VARCHAR(255) at most 255 code points after trailing spaces go, stored as
-- the first 255; BIGINT trimmed sign and digits within 64 bits; BIT(1) 0/1/false/true.
WITH c AS (
  SELECT
    TRY_CAST(trim(id, ' ') AS BIGINT) AS repositories_id,
    substring(name, 1, 255) AS name,
    substring(url, 1, 255) AS url,
    fetched_at, record_id, http_status
  FROM repo_snapshots
  WHERE (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
      AND (name IS NULL OR length(rtrim(name, ' ')) <= 255)
      AND (url IS NULL OR length(rtrim(url, ' ')) <= 255)
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY repositories_id ORDER BY fetched_at DESC, record_id DESC) AS rn
  FROM c WHERE repositories_id IS NOT NULL
)
SELECT repositories_id, name, url, fetched_at, record_id FROM w WHERE rn = 1 AND http_status <> 404
