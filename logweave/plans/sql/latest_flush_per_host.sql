-- uses: envelopes, metric_records, datanode_flush
SELECT hostname, "timestamp", flush_nanos_num_ops, flush_nanos_avg_time, "partition", "offset"
FROM datanode_flush
QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
