-- uses: envelopes
WITH e AS (SELECT * FROM service_env UNION ALL SELECT * FROM audit_env UNION ALL SELECT * FROM jmx_env)
SELECT host, topic, to_timestamp((epoch_ms(arrival_time) // 3600000) * 3600) AS arrival_hour, count(*) AS records,
       sum(octet_length(encode(message))) AS message_bytes
FROM e GROUP BY ALL
