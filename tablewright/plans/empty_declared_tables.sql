-- DuckDB reference for a database holding only the declared tables, empty.
SELECT DISTINCT table_name, CAST(0 AS BIGINT) AS row_count FROM column_specs
