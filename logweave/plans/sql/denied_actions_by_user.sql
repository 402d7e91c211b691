-- uses: envelopes, audit_events
SELECT ugi, ip, count(*) AS denied, count(DISTINCT cmd) AS commands,
       min("time") AS first_time, max("time") AS last_time
FROM audit_events WHERE NOT allowed GROUP BY ALL
