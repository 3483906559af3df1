-- DuckDB reference for users rows derived from each actor's latest event.
WITH l AS (
  SELECT actor.id AS users_id, arg_max_null(actor, (created_at, event_id)) AS a
  FROM activity_log WHERE actor.id IS NOT NULL GROUP BY actor.id
)
SELECT a.login AS login, users_id, a.avatar_url AS avatar_url, a.gravatar_id AS gravatar_id, a.url AS url,
       NULL::VARCHAR AS html_url, NULL::VARCHAR AS followers_url, NULL::VARCHAR AS following_url,
       NULL::VARCHAR AS gists_url, NULL::VARCHAR AS starred_url, NULL::VARCHAR AS subscriptions_url,
       NULL::VARCHAR AS organizations_url, NULL::VARCHAR AS repos_url, NULL::VARCHAR AS events_url,
       NULL::VARCHAR AS received_events_url, NULL::VARCHAR AS type, NULL::BOOLEAN AS site_admin
FROM l
WHERE (a.login IS NULL OR length(rtrim(a.login, ' ')) <= 255) AND (a.avatar_url IS NULL OR length(rtrim(a.avatar_url, ' ')) <= 255) AND (a.gravatar_id IS NULL OR length(rtrim(a.gravatar_id, ' ')) <= 255) AND (a.url IS NULL OR length(rtrim(a.url, ' ')) <= 255)
