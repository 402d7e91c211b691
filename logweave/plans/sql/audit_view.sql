-- uses: envelopes, audit_events
SELECT "time", allowed, ugi, ip, cmd, dst, perm, proto FROM audit_events
