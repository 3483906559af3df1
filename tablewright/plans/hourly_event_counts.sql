-- DuckDB reference for distinct events per UTC hour of event time and event type.
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', created_at)) AS window_start, event_type,
       count(DISTINCT event_id) AS events
FROM activity_log GROUP BY 1, 2
