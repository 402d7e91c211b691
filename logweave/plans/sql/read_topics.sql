WITH r AS (SELECT * FROM service_log_records UNION ALL SELECT * FROM audit_log_records
           UNION ALL SELECT * FROM jmx_records)
SELECT topic, "partition", "offset", "timestamp", key, value FROM r
WHERE topic IN (SELECT topic FROM topic_routes)
