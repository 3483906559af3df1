-- Fetch batches with the latencies of their distinct records, as exact percentiles
WITH records AS (
    SELECT DISTINCT 'accounts' AS kind, batch_id, record_id, fetched_at FROM account_snapshots
    UNION ALL
    SELECT DISTINCT 'repositories', batch_id, record_id, fetched_at FROM repo_snapshots
), ranked AS (
    SELECT batch_id, (epoch_us(fetched_at) - epoch_us(started_at)) / 1e6 AS latency,
           row_number() OVER (PARTITION BY batch_id ORDER BY fetched_at) AS rank, count(*) OVER (PARTITION BY batch_id) AS n
    FROM records JOIN fetch_batches USING (batch_id, kind)
)
SELECT b.batch_id, b.kind, count(latency) AS records, min(latency) AS min_latency,
       min(latency) FILTER (100 * rank >= 50 * n) AS p50, min(latency) FILTER (100 * rank >= 90 * n) AS p90,
       min(latency) FILTER (100 * rank >= 99 * n) AS p99, max(latency) AS max_latency
FROM fetch_batches b LEFT JOIN ranked USING (batch_id)
GROUP BY b.batch_id, b.kind
