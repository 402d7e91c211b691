-- uses: envelopes, service_logs
WITH lines AS (SELECT DISTINCT s.topic, s."partition", s."offset", s.host, s.class_name, s.level, s.information,
                      e.arrival_time
               FROM service_logs s JOIN service_env e USING (topic, "partition", "offset")
               WHERE s.level IN ('ERROR', 'FATAL')),
numbered AS (SELECT *, row_number() OVER (PARTITION BY host, class_name
                                          ORDER BY arrival_time, topic, "partition", "offset") AS place FROM lines),
-- Of each line, the first one that arrives half an hour later or more.
following AS (SELECT a.host, a.class_name, a.place, min(b.place) AS after_silence
              FROM numbered a JOIN numbered b ON a.host = b.host AND a.class_name = b.class_name
                   AND b.arrival_time >= a.arrival_time + INTERVAL 30 MINUTE
              GROUP BY ALL),
alerts AS (
  WITH RECURSIVE chain AS (
    SELECT host, class_name, place FROM numbered WHERE place = 1
    UNION ALL
    SELECT f.host, f.class_name, f.after_silence FROM chain c JOIN following f USING (host, class_name, place))
  SELECT * FROM chain)
SELECT topic, "partition", "offset", host, class_name, level, information, arrival_time
FROM numbered SEMI JOIN alerts USING (host, class_name, place)
