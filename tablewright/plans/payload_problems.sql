-- DuckDB reference for activity events whose payload is missing or not one JSON object.
SELECT DISTINCT ON (event_id) event_id, event_type,
       CASE WHEN payload IS NULL THEN 'missing' ELSE 'malformed' END AS problem,
       CAST(length(payload) AS INTEGER) AS payload_chars
FROM activity_log
WHERE payload IS NULL OR NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
