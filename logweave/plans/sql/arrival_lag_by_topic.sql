-- uses: envelopes, audit_events, metric_records
WITH u AS (SELECT topic, "partition", "offset", "time" AS event_ms, epoch_ms(arrival_time) AS arrival_ms FROM audit_events
           UNION ALL
           SELECT topic, "partition", "offset", "timestamp", epoch_ms(arrival_time) FROM metric_records),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM u)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE arrival_ms - event_ms > 60000) AS late_records,
       max(arrival_ms - event_ms) AS max_lag_ms, min(arrival_ms - event_ms) AS min_lag_ms
FROM d GROUP BY topic
