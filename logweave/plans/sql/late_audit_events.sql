-- uses: envelopes, audit_events
WITH ev AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                   make_timestamp("time" * 1000) AS event_time, arrival_time FROM audit_events),
wm AS (SELECT *, max(event_time) OVER (ORDER BY arrival_time, "partition", "offset"
                                       GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
       FROM ev)
SELECT topic, "partition", "offset", event_time, arrival_time,
       CAST(epoch_ms(watermark) - epoch_ms(event_time) AS BIGINT) AS lateness_ms
FROM wm WHERE event_time < watermark
