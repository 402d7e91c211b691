-- uses: envelopes, metric_records, datanode_flush
SELECT topic, "partition", "offset", "timestamp", hostname, flush_nanos_num_ops, flush_nanos_avg_time
FROM datanode_flush
