-- DuckDB reference for distinct events, actors and repositories per UTC day and event type.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, event_type,
       count(DISTINCT event_id) AS events, count(DISTINCT actor.id) AS actors, count(DISTINCT repo.id) AS repos
FROM activity_log GROUP BY 1, 2
