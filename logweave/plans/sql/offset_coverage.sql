WITH r AS (SELECT * FROM service_log_records UNION ALL SELECT * FROM audit_log_records
           UNION ALL SELECT * FROM jmx_records),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM r)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM d GROUP BY ALL
