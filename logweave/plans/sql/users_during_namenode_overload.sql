-- uses: envelopes, audit_events, metric_records
WITH kept AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM metric_records
              WHERE contains(path, 'hadoop-metrics-namenode') AND record_name IN ('rpc.rpc', 'dfs.FSNamesystem')),
pairs AS (SELECT host, "timestamp" - ("timestamp" % 60000) AS minute_start_ms,
                 list_transform(['CallQueueLength', 'RpcQueueTimeAvgTime', 'RpcProcessingTimeAvgTime'],
                   lambda name: list_filter(string_split(replace(data, ' ', ''), ','),
                                            lambda x: x = name OR starts_with(x, name || '='))[-1]) AS found
          FROM kept),
numbers AS (SELECT host, minute_start_ms, list_transform(found, lambda x:
                   CASE WHEN regexp_full_match(x, '[^=]*=[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(substr(x, strpos(x, '=') + 1) AS DOUBLE))
                        THEN TRY_CAST(substr(x, strpos(x, '=') + 1) AS DOUBLE) END) AS n
            FROM pairs),
minutes AS (SELECT host, minute_start_ms, avg(n[2]) > avg(n[3]) AS overloaded FROM numbers GROUP BY ALL
            HAVING avg(n[2]) > avg(n[3]) IS NOT NULL),
marked AS (SELECT *, overloaded AND NOT coalesce(lag(overloaded) OVER (PARTITION BY host ORDER BY minute_start_ms), false) AS starts
           FROM minutes),
overloads AS (SELECT m.host, m.minute_start_ms AS overload_start_ms,
                     coalesce((SELECT min(minute_start_ms) FROM minutes c
                               WHERE c.host = m.host AND NOT c.overloaded AND c.minute_start_ms > m.minute_start_ms),
                              (SELECT max(minute_start_ms) + 60000 FROM minutes c WHERE c.host = m.host AND c.overloaded)) AS overload_end_ms
              FROM marked m WHERE m.starts),
events AS (SELECT DISTINCT a.topic, a."partition", a."offset", e.host, a."time", a.ugi
           FROM audit_events a JOIN audit_env e USING (topic, "partition", "offset"))
SELECT o.host, overload_start_ms, overload_end_ms, ugi, count(*) AS actions,
       count(*) / sum(count(*)) OVER (PARTITION BY o.host, overload_start_ms) AS share
FROM overloads o JOIN events e ON e.host = o.host AND e."time" >= overload_start_ms AND e."time" < overload_end_ms
GROUP BY o.host, overload_start_ms, overload_end_ms, ugi
