-- DuckDB reference for values that fit only because trailing spaces past 255 characters are cut.
SELECT 'users' AS table_name, record_id, 'login' AS column_name, CAST(length(login) AS INTEGER) AS raw_chars, substring(login, 1, 255) AS stored_value FROM account_snapshots WHERE length(login) > 255 AND length(rtrim(login, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'avatar_url' AS column_name, CAST(length(avatar_url) AS INTEGER) AS raw_chars, substring(avatar_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(avatar_url) > 255 AND length(rtrim(avatar_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'gravatar_id' AS column_name, CAST(length(gravatar_id) AS INTEGER) AS raw_chars, substring(gravatar_id, 1, 255) AS stored_value FROM account_snapshots WHERE length(gravatar_id) > 255 AND length(rtrim(gravatar_id, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'url' AS column_name, CAST(length(url) AS INTEGER) AS raw_chars, substring(url, 1, 255) AS stored_value FROM account_snapshots WHERE length(url) > 255 AND length(rtrim(url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'html_url' AS column_name, CAST(length(html_url) AS INTEGER) AS raw_chars, substring(html_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(html_url) > 255 AND length(rtrim(html_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'followers_url' AS column_name, CAST(length(followers_url) AS INTEGER) AS raw_chars, substring(followers_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(followers_url) > 255 AND length(rtrim(followers_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'following_url' AS column_name, CAST(length(following_url) AS INTEGER) AS raw_chars, substring(following_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(following_url) > 255 AND length(rtrim(following_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'gists_url' AS column_name, CAST(length(gists_url) AS INTEGER) AS raw_chars, substring(gists_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(gists_url) > 255 AND length(rtrim(gists_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'starred_url' AS column_name, CAST(length(starred_url) AS INTEGER) AS raw_chars, substring(starred_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(starred_url) > 255 AND length(rtrim(starred_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'subscriptions_url' AS column_name, CAST(length(subscriptions_url) AS INTEGER) AS raw_chars, substring(subscriptions_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(subscriptions_url) > 255 AND length(rtrim(subscriptions_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'organizations_url' AS column_name, CAST(length(organizations_url) AS INTEGER) AS raw_chars, substring(organizations_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(organizations_url) > 255 AND length(rtrim(organizations_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'repos_url' AS column_name, CAST(length(repos_url) AS INTEGER) AS raw_chars, substring(repos_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(repos_url) > 255 AND length(rtrim(repos_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'events_url' AS column_name, CAST(length(events_url) AS INTEGER) AS raw_chars, substring(events_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(events_url) > 255 AND length(rtrim(events_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'received_events_url' AS column_name, CAST(length(received_events_url) AS INTEGER) AS raw_chars, substring(received_events_url, 1, 255) AS stored_value FROM account_snapshots WHERE length(received_events_url) > 255 AND length(rtrim(received_events_url, ' ')) <= 255
UNION ALL
SELECT 'users' AS table_name, record_id, 'type' AS column_name, CAST(length(type) AS INTEGER) AS raw_chars, substring(type, 1, 255) AS stored_value FROM account_snapshots WHERE length(type) > 255 AND length(rtrim(type, ' ')) <= 255
UNION ALL
SELECT 'repositories' AS table_name, record_id, 'name' AS column_name, CAST(length(name) AS INTEGER) AS raw_chars, substring(name, 1, 255) AS stored_value FROM repo_snapshots WHERE length(name) > 255 AND length(rtrim(name, ' ')) <= 255
UNION ALL
SELECT 'repositories' AS table_name, record_id, 'url' AS column_name, CAST(length(url) AS INTEGER) AS raw_chars, substring(url, 1, 255) AS stored_value FROM repo_snapshots WHERE length(url) > 255 AND length(rtrim(url, ' ')) <= 255
