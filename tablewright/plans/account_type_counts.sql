-- DuckDB reference for live accounts per stored type and admin flag.
-- Value rules: VARCHAR(255) at most 255 code points after trailing spaces go, stored as
-- the first 255; BIGINT trimmed sign and digits within 64 bits; BIT(1) 0/1/false/true.
SELECT type, site_admin, count(*) AS accounts FROM (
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
    fetched_at, record_id, http_status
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
w AS (
  SELECT *, row_number() OVER (PARTITION BY users_id ORDER BY fetched_at DESC, record_id DESC) AS rn
  FROM c WHERE users_id IS NOT NULL
)
SELECT login, users_id, avatar_url, gravatar_id, url, html_url, followers_url, following_url, gists_url, starred_url, subscriptions_url, organizations_url, repos_url, events_url, received_events_url, type, site_admin, fetched_at, record_id FROM w WHERE rn = 1 AND http_status <> 404
) t GROUP BY type, site_admin
