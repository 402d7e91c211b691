-- uses: envelopes, metric_records, datanode_flush
SELECT host, hostname, count(*) AS records FROM datanode_flush WHERE host <> hostname GROUP BY ALL
