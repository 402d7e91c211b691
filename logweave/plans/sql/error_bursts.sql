-- uses: envelopes, service_logs
SELECT host, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS errors
FROM service_logs WHERE level IN ('ERROR', 'FATAL') GROUP BY ALL HAVING count(*) >= 10
