-- uses: envelopes, audit_events
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "time",
       allowed, ugi, ip, cmd, src, dst, perm
FROM audit_events WHERE cmd IN ('rename', 'delete', 'setPermission', 'setOwner')
