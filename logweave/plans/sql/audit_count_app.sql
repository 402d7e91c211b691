-- uses: envelopes, audit_events
SELECT cmd, count(*) AS n FROM audit_events WHERE allowed GROUP BY cmd
