-- uses: envelopes, metric_records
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
            FROM pairs)
SELECT host, minute_start_ms, count(*) AS samples, avg(n[1]) AS mean_queue_length, max(n[1]) AS max_queue_length,
       avg(n[2]) AS mean_queue_time, avg(n[3]) AS mean_processing_time, avg(n[2]) > avg(n[3]) AS overloaded
FROM numbers GROUP BY host, minute_start_ms
