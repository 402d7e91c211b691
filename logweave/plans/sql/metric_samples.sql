-- uses: envelopes, metric_records
SELECT topic, "partition", "offset", "timestamp", record_name, pos, name, text, number FROM metric_samples
