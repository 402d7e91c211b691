-- uses: envelopes, service_logs
SELECT topic, host, level, substr(date, 1, 13) AS log_hour, count(*) AS lines FROM service_logs GROUP BY ALL
