-- uses: envelopes
SELECT topic, "partition", "offset", arrival_time, message, host, path FROM service_env WHERE contains(topic, '_log')
