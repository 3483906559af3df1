-- DuckDB reference for every rejected value of the account snapshots.
-- Value rules: VARCHAR(255) at most 255 code points after trailing spaces go, stored as
-- the first 255; BIGINT trimmed sign and digits within 64 bits; BIT(1) 0/1/false/true.
SELECT record_id, 'login' AS column_name, 'too_long' AS reason, login AS raw_value FROM account_snapshots WHERE NOT (login IS NULL OR length(rtrim(login, ' ')) <= 255)
UNION ALL
SELECT record_id, 'users_id' AS column_name, 'not_bigint' AS reason, id AS raw_value FROM account_snapshots WHERE NOT (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT record_id, 'avatar_url' AS column_name, 'too_long' AS reason, avatar_url AS raw_value FROM account_snapshots WHERE NOT (avatar_url IS NULL OR length(rtrim(avatar_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'gravatar_id' AS column_name, 'too_long' AS reason, gravatar_id AS raw_value FROM account_snapshots WHERE NOT (gravatar_id IS NULL OR length(rtrim(gravatar_id, ' ')) <= 255)
UNION ALL
SELECT record_id, 'url' AS column_name, 'too_long' AS reason, url AS raw_value FROM account_snapshots WHERE NOT (url IS NULL OR length(rtrim(url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'html_url' AS column_name, 'too_long' AS reason, html_url AS raw_value FROM account_snapshots WHERE NOT (html_url IS NULL OR length(rtrim(html_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'followers_url' AS column_name, 'too_long' AS reason, followers_url AS raw_value FROM account_snapshots WHERE NOT (followers_url IS NULL OR length(rtrim(followers_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'following_url' AS column_name, 'too_long' AS reason, following_url AS raw_value FROM account_snapshots WHERE NOT (following_url IS NULL OR length(rtrim(following_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'gists_url' AS column_name, 'too_long' AS reason, gists_url AS raw_value FROM account_snapshots WHERE NOT (gists_url IS NULL OR length(rtrim(gists_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'starred_url' AS column_name, 'too_long' AS reason, starred_url AS raw_value FROM account_snapshots WHERE NOT (starred_url IS NULL OR length(rtrim(starred_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'subscriptions_url' AS column_name, 'too_long' AS reason, subscriptions_url AS raw_value FROM account_snapshots WHERE NOT (subscriptions_url IS NULL OR length(rtrim(subscriptions_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'organizations_url' AS column_name, 'too_long' AS reason, organizations_url AS raw_value FROM account_snapshots WHERE NOT (organizations_url IS NULL OR length(rtrim(organizations_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'repos_url' AS column_name, 'too_long' AS reason, repos_url AS raw_value FROM account_snapshots WHERE NOT (repos_url IS NULL OR length(rtrim(repos_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'events_url' AS column_name, 'too_long' AS reason, events_url AS raw_value FROM account_snapshots WHERE NOT (events_url IS NULL OR length(rtrim(events_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'received_events_url' AS column_name, 'too_long' AS reason, received_events_url AS raw_value FROM account_snapshots WHERE NOT (received_events_url IS NULL OR length(rtrim(received_events_url, ' ')) <= 255)
UNION ALL
SELECT record_id, 'type' AS column_name, 'too_long' AS reason, type AS raw_value FROM account_snapshots WHERE NOT (type IS NULL OR length(rtrim(type, ' ')) <= 255)
UNION ALL
SELECT record_id, 'site_admin' AS column_name, 'not_bit' AS reason, site_admin AS raw_value FROM account_snapshots WHERE NOT (site_admin IS NULL OR lower(trim(site_admin, ' ')) IN ('0', '1', 'false', 'true'))
