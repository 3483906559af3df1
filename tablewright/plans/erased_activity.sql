-- DuckDB reference for activity without deleted accounts; latest_accounts and deleted_accounts are given.
WITH held AS (
  SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS users_id, login FROM account_snapshots
  UNION ALL SELECT actor.id, actor.login FROM activity_log
),
gone AS (
  SELECT DISTINCT lower(trim(login, ' ')) AS login FROM held
  WHERE users_id IN (SELECT users_id FROM deleted_accounts) AND trim(login, ' ') <> ''
    AND lower(trim(login, ' ')) NOT IN (SELECT lower(trim(login, ' ')) FROM latest_accounts WHERE login IS NOT NULL)
),
texts AS (
  SELECT DISTINCT unnest([repo.name, repo.url, payload]) AS text FROM activity_log
),
naming AS (
  SELECT text FROM texts
  WHERE EXISTS (SELECT 1 FROM gone WHERE starts_with(lower(text), login || '/') OR contains(lower(text), ' ' || login || '/')
                                      OR contains(lower(text), '/' || login || '/') OR contains(lower(text), '"' || login || '/'))
),
events AS (SELECT DISTINCT ON (event_id) * FROM activity_log)
SELECT event_id, event_type,
       CASE WHEN actor.id IN (SELECT users_id FROM deleted_accounts)
            THEN {'id': NULL::BIGINT, 'login': NULL::VARCHAR, 'display_login': NULL::VARCHAR, 'gravatar_id': NULL::VARCHAR, 'url': NULL::VARCHAR, 'avatar_url': NULL::VARCHAR}
            ELSE actor END AS actor,
       CASE WHEN repo IS NOT NULL THEN
         {'id': repo.id, 'name': CASE WHEN repo.name NOT IN (SELECT text FROM naming) THEN repo.name END,
          'url': CASE WHEN repo.url NOT IN (SELECT text FROM naming) THEN repo.url END} END AS repo,
       CASE WHEN lower(trim(org_login, ' ')) NOT IN (SELECT login FROM gone) THEN org_login END AS org_login,
       is_public, created_at, received_at,
       CASE WHEN payload NOT IN (SELECT text FROM naming) THEN payload END AS payload
FROM events
