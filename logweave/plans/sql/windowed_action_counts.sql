-- uses: envelopes, audit_events
SELECT "time" - ("time" % 10000) AS window_start_ms, count(*) AS actions,
       count(*) FILTER (WHERE allowed) AS allowed_actions
FROM audit_events GROUP BY ALL
