-- uses: envelopes, audit_events
SELECT epoch_ms(arrival_time) - (epoch_ms(arrival_time) % 10000) AS window_start_ms, cmd, count(*) AS n
FROM audit_events WHERE allowed GROUP BY ALL
