-- uses: envelopes, metric_records, datanode_flush
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", hostname,
                  "timestamp", flush_nanos_num_ops
           FROM datanode_flush WHERE has_ops),
d AS (SELECT *, flush_nanos_num_ops - lag(flush_nanos_num_ops) OVER
                 (PARTITION BY hostname ORDER BY "timestamp", "partition", "offset") AS diff FROM r)
SELECT hostname, "timestamp", "partition", "offset", flush_nanos_num_ops,
       CASE WHEN diff < 0 THEN flush_nanos_num_ops ELSE diff END AS delta
FROM d
