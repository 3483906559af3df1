-- DuckDB reference for distinct and rejected records per fetch batch.
-- Value rules: VARCHAR(255) at most 255 code points after trailing spaces go, stored as
-- the first 255; BIGINT trimmed sign and digits within 64 bits; BIT(1) 0/1/false/true.
WITH r AS (
  SELECT DISTINCT batch_id, 'accounts' AS kind, record_id, (CASE WHEN (login IS NULL OR length(rtrim(login, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL)) THEN 0 ELSE 1 END + CASE WHEN (avatar_url IS NULL OR length(rtrim(avatar_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (gravatar_id IS NULL OR length(rtrim(gravatar_id, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (url IS NULL OR length(rtrim(url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (html_url IS NULL OR length(rtrim(html_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (followers_url IS NULL OR length(rtrim(followers_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (following_url IS NULL OR length(rtrim(following_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (gists_url IS NULL OR length(rtrim(gists_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (starred_url IS NULL OR length(rtrim(starred_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (subscriptions_url IS NULL OR length(rtrim(subscriptions_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (organizations_url IS NULL OR length(rtrim(organizations_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (repos_url IS NULL OR length(rtrim(repos_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (events_url IS NULL OR length(rtrim(events_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (received_events_url IS NULL OR length(rtrim(received_events_url, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (type IS NULL OR length(rtrim(type, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (site_admin IS NULL OR lower(trim(site_admin, ' ')) IN ('0', '1', 'false', 'true')) THEN 0 ELSE 1 END) > 0 AS rejected FROM account_snapshots
  UNION ALL
  SELECT DISTINCT batch_id, 'repositories', record_id, (CASE WHEN (id IS NULL OR (regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL)) THEN 0 ELSE 1 END + CASE WHEN (name IS NULL OR length(rtrim(name, ' ')) <= 255) THEN 0 ELSE 1 END + CASE WHEN (url IS NULL OR length(rtrim(url, ' ')) <= 255) THEN 0 ELSE 1 END) > 0 FROM repo_snapshots
)
SELECT batch_id, kind, count(*) AS records, count(*) FILTER (WHERE rejected) AS rejected_records,
       CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) AS rejected_share
FROM r GROUP BY batch_id, kind
