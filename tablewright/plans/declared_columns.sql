-- DuckDB reference for the catalog columns of the declared tables.
SELECT table_name, ordinal, column_name,
       CASE upper(replace(declared_type, ' ', '')) WHEN 'BIGINT' THEN 'bigint' WHEN 'BIT(1)' THEN 'boolean' ELSE 'string' END AS data_type
FROM (SELECT DISTINCT * FROM column_specs) s
