-- uses: envelopes, metric_records
WITH s AS (SELECT DISTINCT host, record_name, "timestamp" FROM metric_records),
g AS (SELECT host, record_name, lag("timestamp") OVER (PARTITION BY host, record_name ORDER BY "timestamp") AS gap_start_ms,
             "timestamp" AS gap_end_ms FROM s)
SELECT host, record_name, gap_start_ms, gap_end_ms, gap_end_ms - gap_start_ms AS gap_ms
FROM g WHERE gap_end_ms - gap_start_ms > 60000
