-- uses: envelopes
SELECT topic, "partition", "offset", arrival_time, message, host, path FROM service_env
UNION ALL SELECT topic, "partition", "offset", arrival_time, message, host, path FROM audit_env
UNION ALL SELECT topic, "partition", "offset", arrival_time, message, host, path FROM jmx_env
