-- DuckDB reference for every change of an account's type.
WITH r AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS key, fetched_at AS ts, record_id AS rid, lower(trim(type, ' ')) AS vkey, trim(type, ' ') AS vout
  FROM account_snapshots WHERE http_status = 200 AND type IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN lag(vkey) OVER w IS NULL OR lag(vkey) OVER w <> vkey THEN 1 ELSE 0 END AS st
  FROM r WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY ts, rid)
),
g AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY ts, rid ROWS UNBOUNDED PRECEDING) AS seq FROM s),
runs AS (
  SELECT key, seq, arg_min(vout, (ts, rid)) AS vout, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT rid) AS n
  FROM g GROUP BY key, seq
)
SELECT users_id, old_type, new_type, last_seen_old, first_seen_new FROM (
  SELECT key AS users_id, lag(vout) OVER (PARTITION BY key ORDER BY seq) AS old_type, vout AS new_type,
         lag(last_ts) OVER (PARTITION BY key ORDER BY seq) AS last_seen_old, first_ts AS first_seen_new, seq
  FROM runs
) WHERE seq > 1
