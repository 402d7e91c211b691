-- uses: envelopes, metric_records
SELECT topic, "partition", "offset", "timestamp", record_name, data, host, path FROM metric_records
