-- uses: envelopes, audit_events
SELECT ugi, min("time") AS first_time, max("time") AS last_time, count(*) AS actions,
       count(*) FILTER (WHERE allowed) AS allowed_actions
FROM audit_events GROUP BY ugi
