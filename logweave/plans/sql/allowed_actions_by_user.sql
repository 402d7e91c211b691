-- uses: envelopes, audit_events
SELECT ugi, cmd, count(*) AS n FROM audit_events WHERE allowed GROUP BY ALL
