-- DuckDB reference for per-column text profile of both snapshot feeds.
SELECT 'account_snapshots' AS feed, 'login' AS column_name, count(*) AS rows, count(*) FILTER (WHERE login IS NULL) AS nulls, count(*) FILTER (WHERE length(login) = 0) AS empties, count(*) FILTER (WHERE login LIKE ' %' OR login LIKE '% ') AS padded, CAST(max(length(login)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(login, ' ')) > 255) AS over_255, count(DISTINCT login) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE length(id) = 0) AS empties, count(*) FILTER (WHERE id LIKE ' %' OR id LIKE '% ') AS padded, CAST(max(length(id)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(id, ' ')) > 255) AS over_255, count(DISTINCT id) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'avatar_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE avatar_url IS NULL) AS nulls, count(*) FILTER (WHERE length(avatar_url) = 0) AS empties, count(*) FILTER (WHERE avatar_url LIKE ' %' OR avatar_url LIKE '% ') AS padded, CAST(max(length(avatar_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(avatar_url, ' ')) > 255) AS over_255, count(DISTINCT avatar_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'gravatar_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gravatar_id IS NULL) AS nulls, count(*) FILTER (WHERE length(gravatar_id) = 0) AS empties, count(*) FILTER (WHERE gravatar_id LIKE ' %' OR gravatar_id LIKE '% ') AS padded, CAST(max(length(gravatar_id)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(gravatar_id, ' ')) > 255) AS over_255, count(DISTINCT gravatar_id) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE length(url) = 0) AS empties, count(*) FILTER (WHERE url LIKE ' %' OR url LIKE '% ') AS padded, CAST(max(length(url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(url, ' ')) > 255) AS over_255, count(DISTINCT url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'html_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE html_url IS NULL) AS nulls, count(*) FILTER (WHERE length(html_url) = 0) AS empties, count(*) FILTER (WHERE html_url LIKE ' %' OR html_url LIKE '% ') AS padded, CAST(max(length(html_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(html_url, ' ')) > 255) AS over_255, count(DISTINCT html_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'followers_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE followers_url IS NULL) AS nulls, count(*) FILTER (WHERE length(followers_url) = 0) AS empties, count(*) FILTER (WHERE followers_url LIKE ' %' OR followers_url LIKE '% ') AS padded, CAST(max(length(followers_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(followers_url, ' ')) > 255) AS over_255, count(DISTINCT followers_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'following_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE following_url IS NULL) AS nulls, count(*) FILTER (WHERE length(following_url) = 0) AS empties, count(*) FILTER (WHERE following_url LIKE ' %' OR following_url LIKE '% ') AS padded, CAST(max(length(following_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(following_url, ' ')) > 255) AS over_255, count(DISTINCT following_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'gists_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gists_url IS NULL) AS nulls, count(*) FILTER (WHERE length(gists_url) = 0) AS empties, count(*) FILTER (WHERE gists_url LIKE ' %' OR gists_url LIKE '% ') AS padded, CAST(max(length(gists_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(gists_url, ' ')) > 255) AS over_255, count(DISTINCT gists_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'starred_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE starred_url IS NULL) AS nulls, count(*) FILTER (WHERE length(starred_url) = 0) AS empties, count(*) FILTER (WHERE starred_url LIKE ' %' OR starred_url LIKE '% ') AS padded, CAST(max(length(starred_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(starred_url, ' ')) > 255) AS over_255, count(DISTINCT starred_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'subscriptions_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subscriptions_url IS NULL) AS nulls, count(*) FILTER (WHERE length(subscriptions_url) = 0) AS empties, count(*) FILTER (WHERE subscriptions_url LIKE ' %' OR subscriptions_url LIKE '% ') AS padded, CAST(max(length(subscriptions_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(subscriptions_url, ' ')) > 255) AS over_255, count(DISTINCT subscriptions_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'organizations_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE organizations_url IS NULL) AS nulls, count(*) FILTER (WHERE length(organizations_url) = 0) AS empties, count(*) FILTER (WHERE organizations_url LIKE ' %' OR organizations_url LIKE '% ') AS padded, CAST(max(length(organizations_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(organizations_url, ' ')) > 255) AS over_255, count(DISTINCT organizations_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'repos_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE repos_url IS NULL) AS nulls, count(*) FILTER (WHERE length(repos_url) = 0) AS empties, count(*) FILTER (WHERE repos_url LIKE ' %' OR repos_url LIKE '% ') AS padded, CAST(max(length(repos_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(repos_url, ' ')) > 255) AS over_255, count(DISTINCT repos_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'events_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE events_url IS NULL) AS nulls, count(*) FILTER (WHERE length(events_url) = 0) AS empties, count(*) FILTER (WHERE events_url LIKE ' %' OR events_url LIKE '% ') AS padded, CAST(max(length(events_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(events_url, ' ')) > 255) AS over_255, count(DISTINCT events_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'received_events_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE received_events_url IS NULL) AS nulls, count(*) FILTER (WHERE length(received_events_url) = 0) AS empties, count(*) FILTER (WHERE received_events_url LIKE ' %' OR received_events_url LIKE '% ') AS padded, CAST(max(length(received_events_url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(received_events_url, ' ')) > 255) AS over_255, count(DISTINCT received_events_url) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE type IS NULL) AS nulls, count(*) FILTER (WHERE length(type) = 0) AS empties, count(*) FILTER (WHERE type LIKE ' %' OR type LIKE '% ') AS padded, CAST(max(length(type)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(type, ' ')) > 255) AS over_255, count(DISTINCT type) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS feed, 'site_admin' AS column_name, count(*) AS rows, count(*) FILTER (WHERE site_admin IS NULL) AS nulls, count(*) FILTER (WHERE length(site_admin) = 0) AS empties, count(*) FILTER (WHERE site_admin LIKE ' %' OR site_admin LIKE '% ') AS padded, CAST(max(length(site_admin)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(site_admin, ' ')) > 255) AS over_255, count(DISTINCT site_admin) AS distinct_values FROM account_snapshots
UNION ALL
SELECT 'repo_snapshots' AS feed, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE length(id) = 0) AS empties, count(*) FILTER (WHERE id LIKE ' %' OR id LIKE '% ') AS padded, CAST(max(length(id)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(id, ' ')) > 255) AS over_255, count(DISTINCT id) AS distinct_values FROM repo_snapshots
UNION ALL
SELECT 'repo_snapshots' AS feed, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE length(name) = 0) AS empties, count(*) FILTER (WHERE name LIKE ' %' OR name LIKE '% ') AS padded, CAST(max(length(name)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(name, ' ')) > 255) AS over_255, count(DISTINCT name) AS distinct_values FROM repo_snapshots
UNION ALL
SELECT 'repo_snapshots' AS feed, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE length(url) = 0) AS empties, count(*) FILTER (WHERE url LIKE ' %' OR url LIKE '% ') AS padded, CAST(max(length(url)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE length(rtrim(url, ' ')) > 255) AS over_255, count(DISTINCT url) AS distinct_values FROM repo_snapshots
