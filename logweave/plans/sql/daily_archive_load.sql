-- uses: envelopes, audit_events, service_logs, metric_records, datanode_flush
WITH stored AS (
  SELECT DISTINCT 'service_logs' AS dataset, topic, "partition", "offset", epoch_ms(event_time) + 8 * 3600000 AS ms FROM service_logs
  UNION ALL SELECT DISTINCT 'audit_events', topic, "partition", "offset", "time" FROM audit_events
  UNION ALL SELECT DISTINCT 'datanode_flush', topic, "partition", "offset", "timestamp" FROM datanode_flush)
SELECT dataset, ms - ((ms % 86400000) + 86400000) % 86400000 AS day_start_ms, count(*) AS "rows" FROM stored GROUP BY ALL
