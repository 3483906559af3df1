-- DuckDB reference for the ledger of a batch-by-batch load of the account feed.
SELECT batch_id, count(*) AS source_rows,
       count(*) FILTER (WHERE http_status = 200 AND ((login IS NULL OR length(rtrim(login, ' ')) <= 255)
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
      AND (site_admin IS NULL OR lower(trim(site_admin, ' ')) IN ('0', '1', 'false', 'true')))) AS loaded_rows,
       count(*) FILTER (WHERE http_status = 200 AND NOT ((login IS NULL OR length(rtrim(login, ' ')) <= 255)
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
      AND (site_admin IS NULL OR lower(trim(site_admin, ' ')) IN ('0', '1', 'false', 'true')))) AS rejected_rows
FROM account_snapshots GROUP BY batch_id
