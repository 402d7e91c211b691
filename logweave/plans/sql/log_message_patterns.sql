-- uses: envelopes, service_logs
SELECT topic, regexp_replace(information, '[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*', '*', 'g') AS pattern,
       count(*) AS lines, count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) AS error_lines,
       count(DISTINCT host) AS hosts, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM service_logs GROUP BY ALL
