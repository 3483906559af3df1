-- DuckDB reference for accounts whose latest fetch is 404.
WITH r AS (SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS users_id, fetched_at, record_id, http_status FROM account_snapshots),
s AS (
  SELECT users_id, arg_max(http_status, (fetched_at, record_id)) AS last_status,
         max(fetched_at) FILTER (WHERE http_status = 200) AS last_ok_at
  FROM r WHERE users_id IS NOT NULL GROUP BY 1
)
SELECT s.users_id, s.last_ok_at,
       (SELECT min(fetched_at) FROM r WHERE r.users_id = s.users_id AND r.http_status = 404
          AND (s.last_ok_at IS NULL OR r.fetched_at > s.last_ok_at)) AS first_gone_at
FROM s WHERE last_status = 404
