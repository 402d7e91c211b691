-- uses: envelopes, audit_events, service_logs, metric_records, datanode_flush, rejects
SELECT 'service_logs' AS dataset, count(*) AS "rows" FROM service_logs
UNION ALL SELECT 'audit_events', count(*) FROM audit_events
UNION ALL SELECT 'datanode_flush', count(*) FROM datanode_flush
UNION ALL SELECT 'rejects', count(*) FROM rec_errors WHERE error IS NOT NULL
