-- DuckDB reference for every rejected value of the repository snapshots.
-- Value rules: VARCHAR(255) at most 255 code points after trailing spaces go, stored as
-- the first 255; BIGINT trimmed sign and digits within 64 bits; BIT(1) 0/1/false/true.
SELECT record_id, 'repositories_id' AS column_name, 'not_bigint' AS reason, id AS raw_value FROM repo_snapshots WHERE NOT (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT record_id, 'name' AS column_name, 'too_long' AS reason, name AS raw_value FROM repo_snapshots WHERE NOT (name IS NULL OR length(rtrim(name, ' ')) <= 255)
UNION ALL
SELECT record_id, 'url' AS column_name, 'too_long' AS reason, url AS raw_value FROM repo_snapshots WHERE NOT (url IS NULL OR length(rtrim(url, ' ')) <= 255)
