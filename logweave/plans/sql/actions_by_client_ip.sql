-- uses: envelopes, audit_events
SELECT ip, count(*) AS actions, count(*) FILTER (WHERE allowed) AS allowed_actions,
       count(DISTINCT ugi) AS users
FROM audit_events GROUP BY ip
