-- uses: envelopes, audit_events
SELECT s AS window_start_ms, s + 3600000 AS window_end_ms, cmd, count(*) AS n
FROM audit_events, LATERAL (SELECT unnest(range(0, 6)) AS k) ks,
     LATERAL (SELECT "time" - ("time" % 600000) - k * 600000 AS s) ss
WHERE allowed GROUP BY ALL
