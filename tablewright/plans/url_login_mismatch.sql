-- DuckDB reference for profile links that do not point at the record's own login.
WITH b AS (SELECT *, lower(trim(login, ' ')) AS k FROM account_snapshots WHERE http_status = 200 AND login IS NOT NULL)
SELECT record_id, 'url' AS column_name, login, url AS value FROM b WHERE url IS NOT NULL AND NOT ends_with(lower(url), '/users/' || k)
UNION ALL
SELECT record_id, 'html_url', login, html_url FROM b WHERE html_url IS NOT NULL AND NOT ends_with(lower(html_url), '/' || k)
UNION ALL
SELECT record_id, 'followers_url', login, followers_url FROM b WHERE followers_url IS NOT NULL AND NOT contains(lower(followers_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'following_url', login, following_url FROM b WHERE following_url IS NOT NULL AND NOT contains(lower(following_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'gists_url', login, gists_url FROM b WHERE gists_url IS NOT NULL AND NOT contains(lower(gists_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'starred_url', login, starred_url FROM b WHERE starred_url IS NOT NULL AND NOT contains(lower(starred_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'subscriptions_url', login, subscriptions_url FROM b WHERE subscriptions_url IS NOT NULL AND NOT contains(lower(subscriptions_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'organizations_url', login, organizations_url FROM b WHERE organizations_url IS NOT NULL AND NOT contains(lower(organizations_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'repos_url', login, repos_url FROM b WHERE repos_url IS NOT NULL AND NOT contains(lower(repos_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'events_url', login, events_url FROM b WHERE events_url IS NOT NULL AND NOT contains(lower(events_url), '/users/' || k || '/')
UNION ALL
SELECT record_id, 'received_events_url', login, received_events_url FROM b WHERE received_events_url IS NOT NULL AND NOT contains(lower(received_events_url), '/users/' || k || '/')
