-- uses: envelopes, audit_events
SELECT cmd, allowed, count(*) AS n FROM audit_events GROUP BY ROLLUP (cmd, allowed)
