-- DuckDB reference for the ten account ids with the most distinct records.
WITH i AS (SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS users_id, record_id FROM account_snapshots),
c AS (SELECT users_id, count(DISTINCT record_id) AS records FROM i WHERE users_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(DISTINCT record_id) AS n FROM i WHERE users_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY records DESC, users_id) AS INTEGER) AS rank, users_id, records,
       CAST(records AS DOUBLE) / n AS share
FROM c, t ORDER BY records DESC, users_id LIMIT 10
