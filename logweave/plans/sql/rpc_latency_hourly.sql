-- uses: envelopes, metric_records
WITH p AS (SELECT host, "timestamp", string_split(replace(data, ' ', ''), ',') AS pairs
           FROM metric_records WHERE record_name = 'rpc.rpc'),
t AS (SELECT host, "timestamp",
        list_filter(pairs, lambda x: x = 'RpcQueueTimeAvgTime' OR starts_with(x, 'RpcQueueTimeAvgTime='))[-1] AS q,
        list_filter(pairs, lambda x: x = 'RpcProcessingTimeAvgTime' OR starts_with(x, 'RpcProcessingTimeAvgTime='))[-1] AS pr,
        list_filter(pairs, lambda x: x = 'CallQueueLength' OR starts_with(x, 'CallQueueLength='))[-1] AS cq
      FROM p),
v AS (SELECT host, "timestamp",
        CASE WHEN strpos(q, '=') > 0 THEN substr(q, strpos(q, '=') + 1) END AS qt,
        CASE WHEN strpos(pr, '=') > 0 THEN substr(pr, strpos(pr, '=') + 1) END AS prt,
        CASE WHEN strpos(cq, '=') > 0 THEN substr(cq, strpos(cq, '=') + 1) END AS cqt
      FROM t),
n AS (SELECT host, "timestamp",
        CASE WHEN regexp_full_match(qt, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(qt AS DOUBLE) END AS queue_time,
        CASE WHEN regexp_full_match(prt, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(prt AS DOUBLE) END AS processing_time,
        CASE WHEN regexp_full_match(cqt, '[+-]?[0-9]+') THEN TRY_CAST(cqt AS BIGINT) END AS call_queue_length
      FROM v)
SELECT host, "timestamp" - ("timestamp" % 3600000) AS hour_start_ms, count(*) AS samples,
       avg(queue_time) FILTER (WHERE NOT isnan(queue_time)) AS mean_queue_time,
       avg(processing_time) FILTER (WHERE NOT isnan(processing_time)) AS mean_processing_time,
       max(call_queue_length) AS max_call_queue_length
FROM n GROUP BY ALL
