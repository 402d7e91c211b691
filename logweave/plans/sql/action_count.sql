-- uses: envelopes, audit_events
SELECT count(*) AS actions FROM audit_events
