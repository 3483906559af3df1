-- DuckDB reference for logins held by more than one account id.
WITH p AS (
  SELECT DISTINCT lower(trim(login, ' ')) AS login_key, CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS account_id
  FROM account_snapshots WHERE http_status = 200 AND login IS NOT NULL
)
SELECT login_key, list_sort(list(account_id)) AS account_ids, count(*) AS id_count
FROM p WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
