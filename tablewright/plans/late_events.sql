-- DuckDB reference for events delivered more than an hour after they happened.
SELECT DISTINCT ON (event_id) event_id, event_type, created_at, received_at, (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 AS lag_seconds
FROM activity_log WHERE received_at > created_at + INTERVAL 1 HOUR
