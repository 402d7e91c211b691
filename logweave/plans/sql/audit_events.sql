-- uses: envelopes, audit_events
SELECT topic, "partition", "offset", "time", make_timestamp("time" * 1000) AS event_time,
       allowed, ugi, ip, cmd, src, dst, perm, proto
FROM audit_events
