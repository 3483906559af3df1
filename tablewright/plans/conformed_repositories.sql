-- DuckDB reference for every repository snapshot row fitted to repositories, rows with a rejected value dropped.
-- Value rules: VARCHAR(255) at most 255 code points after trailing spaces go, stored as
-- the first 255; BIGINT trimmed sign and digits within 64 bits; BIT(1) 0/1/false/true.
SELECT
    TRY_CAST(trim(id, ' ') AS BIGINT) AS repositories_id,
    substring(name, 1, 255) AS name,
    substring(url, 1, 255) AS url
FROM repo_snapshots
WHERE (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
      AND (name IS NULL OR length(rtrim(name, ' ')) <= 255)
      AND (url IS NULL OR length(rtrim(url, ' ')) <= 255)
