-- DuckDB reference for feed columns without a declared column, for the delivered feeds.
SELECT * FROM (VALUES
  ('users', 'record_id', 'extra'), ('users', 'batch_id', 'extra'), ('users', 'fetched_at', 'extra'), ('users', 'http_status', 'extra'),
  ('repositories', 'record_id', 'extra'), ('repositories', 'batch_id', 'extra'), ('repositories', 'fetched_at', 'extra'), ('repositories', 'http_status', 'extra')
) t(table_name, column_name, status)
