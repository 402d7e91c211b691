-- uses: envelopes
SELECT topic, "partition", "offset", arrival_time, message, host, path FROM jmx_env
WHERE contains(path, 'hadoop-metrics-datanode')
