-- DuckDB reference for the changes that each batch causes in users: the state is worked out anew before and after every batch.
-- Value rules: as in latest_accounts.sql.
WITH c AS (
  SELECT
    substring(login, 1, 255) AS login,
    TRY_CAST(trim(id, ' ') AS BIGINT) AS users_id,
    substring(avatar_url, 1, 255) AS avatar_url,
    substring(gravatar_id, 1, 255) AS gravatar_id,
    substring(url, 1, 255) AS url,
    substring(html_url, 1, 255) AS html_url,
    substring(followers_url, 1, 255) AS followers_url,
    substring(following_url, 1, 255) AS following_url,
    substring(gists_url, 1, 255) AS gists_url,
    substring(starred_url, 1, 255) AS starred_url,
    substring(subscriptions_url, 1, 255) AS subscriptions_url,
    substring(organizations_url, 1, 255) AS organizations_url,
    substring(repos_url, 1, 255) AS repos_url,
    substring(events_url, 1, 255) AS events_url,
    substring(received_events_url, 1, 255) AS received_events_url,
    substring(type, 1, 255) AS type,
    CASE WHEN lower(trim(site_admin, ' ')) IN ('1', 'true') THEN true WHEN lower(trim(site_admin, ' ')) IN ('0', 'false') THEN false END AS site_admin,
    fetched_at, record_id, http_status, batch_id
  FROM account_snapshots
  WHERE (login IS NULL OR length(rtrim(login, ' ')) <= 255)
      AND (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
      AND (avatar_url IS NULL OR length(rtrim(avatar_url, ' ')) <= 255)
      AND (gravatar_id IS NULL OR length(rtrim(gravatar_id, ' ')) <= 255)
      AND (url IS NULL OR length(rtrim(url, ' ')) <= 255)
      AND (html_url IS NULL OR length(rtrim(html_url, ' ')) <= 255)
      AND (followers_url IS NULL OR length(rtrim(followers_url, ' ')) <= 255)
      AND (following_url IS NULL OR length(rtrim(following_url, ' ')) <= 255)
      AND (gists_url IS NULL OR length(rtrim(gists_url, ' ')) <= 255)
      AND (starred_url IS NULL OR length(rtrim(starred_url, ' ')) <= 255)
      AND (subscriptions_url IS NULL OR length(rtrim(subscriptions_url, ' ')) <= 255)
      AND (organizations_url IS NULL OR length(rtrim(organizations_url, ' ')) <= 255)
      AND (repos_url IS NULL OR length(rtrim(repos_url, ' ')) <= 255)
      AND (events_url IS NULL OR length(rtrim(events_url, ' ')) <= 255)
      AND (received_events_url IS NULL OR length(rtrim(received_events_url, ' ')) <= 255)
      AND (type IS NULL OR length(rtrim(type, ' ')) <= 255)
      AND (site_admin IS NULL OR lower(trim(site_admin, ' ')) IN ('0', '1', 'false', 'true'))
),
b AS (SELECT DISTINCT users_id, batch_id FROM c WHERE users_id IS NOT NULL),
r AS (SELECT b.users_id AS k, b.batch_id AS at_batch, c.* FROM b JOIN c ON c.users_id = b.users_id AND c.batch_id <= b.batch_id),
w AS (
  SELECT *, row_number() OVER (PARTITION BY k, at_batch ORDER BY fetched_at DESC, record_id DESC) AS now,
    row_number() OVER (PARTITION BY k, at_batch, batch_id < at_batch ORDER BY fetched_at DESC, record_id DESC) AS earlier
  FROM r
),
a AS (SELECT * FROM w WHERE now = 1 AND http_status <> 404),
p AS (SELECT * FROM w WHERE earlier = 1 AND batch_id < at_batch AND http_status <> 404)
SELECT b.batch_id, CASE WHEN p.k IS NULL THEN 'insert' WHEN a.k IS NULL THEN 'delete' ELSE 'update' END AS operation,
  a.login, b.users_id, a.avatar_url, a.gravatar_id, a.url, a.html_url, a.followers_url, a.following_url, a.gists_url, a.starred_url, a.subscriptions_url, a.organizations_url, a.repos_url, a.events_url, a.received_events_url, a.type, a.site_admin
FROM b LEFT JOIN a ON a.k = b.users_id AND a.at_batch = b.batch_id LEFT JOIN p ON p.k = b.users_id AND p.at_batch = b.batch_id
WHERE (a.k IS NOT NULL OR p.k IS NOT NULL)
  AND (a.k IS NULL OR p.k IS NULL OR a.login IS DISTINCT FROM p.login OR a.users_id IS DISTINCT FROM p.users_id OR a.avatar_url IS DISTINCT FROM p.avatar_url OR a.gravatar_id IS DISTINCT FROM p.gravatar_id OR a.url IS DISTINCT FROM p.url OR a.html_url IS DISTINCT FROM p.html_url OR a.followers_url IS DISTINCT FROM p.followers_url OR a.following_url IS DISTINCT FROM p.following_url OR a.gists_url IS DISTINCT FROM p.gists_url OR a.starred_url IS DISTINCT FROM p.starred_url OR a.subscriptions_url IS DISTINCT FROM p.subscriptions_url OR a.organizations_url IS DISTINCT FROM p.organizations_url OR a.repos_url IS DISTINCT FROM p.repos_url OR a.events_url IS DISTINCT FROM p.events_url OR a.received_events_url IS DISTINCT FROM p.received_events_url OR a.type IS DISTINCT FROM p.type OR a.site_admin IS DISTINCT FROM p.site_admin)
