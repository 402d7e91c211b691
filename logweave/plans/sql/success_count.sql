-- uses: envelopes, audit_events
SELECT count(*) FILTER (WHERE allowed) AS allowed_actions FROM audit_events
