-- uses: envelopes, service_logs
SELECT host, substr(date, 1, 10) AS log_day, count(*) AS lines,
       count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) AS error_lines,
       count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) / count(*) AS error_share
FROM service_logs GROUP BY ALL
