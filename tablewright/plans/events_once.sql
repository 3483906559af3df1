-- DuckDB reference for the activity feed with each event once.
SELECT DISTINCT ON (event_id) * FROM activity_log
