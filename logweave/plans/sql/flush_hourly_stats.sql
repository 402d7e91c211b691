-- uses: envelopes, metric_records, datanode_flush
SELECT hostname, "timestamp" - ("timestamp" % 3600000) AS hour_start_ms, count(*) AS samples,
       max(flush_nanos_num_ops) AS max_num_ops,
       avg(flush_nanos_avg_time) FILTER (WHERE NOT isnan(flush_nanos_avg_time)) AS mean_avg_time
FROM datanode_flush GROUP BY ALL
