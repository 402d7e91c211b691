-- uses: envelopes, audit_events
SELECT "time" - ("time" % 10000) AS window_start_ms, cmd, count(*) AS n
FROM audit_events WHERE allowed GROUP BY ALL
