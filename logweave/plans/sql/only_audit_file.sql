-- uses: envelopes
SELECT topic, "partition", "offset", arrival_time, message, host, path FROM audit_env
WHERE regexp_replace(path, '/+$', '') = 'hdfs-audit.log' OR ends_with(regexp_replace(path, '/+$', ''), '/hdfs-audit.log')
