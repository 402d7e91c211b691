WITH r AS (SELECT * FROM service_log_records UNION ALL SELECT * FROM audit_log_records
           UNION ALL SELECT * FROM jmx_records),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
      FROM r WHERE value IS NOT NULL AND value <> '')
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM d GROUP BY topic, value HAVING count(*) > 1
