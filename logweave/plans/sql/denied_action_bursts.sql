-- uses: envelopes, audit_events
SELECT ugi, "time" - ("time" % 600000) AS window_start_ms, count(*) AS denied,
       count(DISTINCT cmd) AS commands, count(DISTINCT ip) AS addresses
FROM audit_events WHERE NOT allowed GROUP BY ALL HAVING count(*) >= 3
