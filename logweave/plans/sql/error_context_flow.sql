-- uses: envelopes, metric_records, service_logs
WITH p AS (SELECT *, string_split(replace(data, ' ', ''), ',') AS pairs FROM metric_records
           WHERE record_name = 'jvm.JvmMetrics'),
t AS (SELECT *,
        list_filter(pairs, lambda x: x = 'GcCount' OR starts_with(x, 'GcCount='))[-1] AS a,
        list_filter(pairs, lambda x: x = 'GcTimeMillis' OR starts_with(x, 'GcTimeMillis='))[-1] AS b,
        list_filter(pairs, lambda x: x = 'MemHeapUsedM' OR starts_with(x, 'MemHeapUsedM='))[-1] AS c
      FROM p),
v AS (SELECT *, CASE WHEN strpos(a, '=') > 0 THEN substr(a, strpos(a, '=') + 1) END AS gc_count_text,
                CASE WHEN strpos(b, '=') > 0 THEN substr(b, strpos(b, '=') + 1) END AS gc_time_text,
                CASE WHEN strpos(c, '=') > 0 THEN substr(c, strpos(c, '=') + 1) END AS heap_text FROM t),
samples AS (SELECT DISTINCT topic, "partition", "offset", host, path, "timestamp",
       CASE WHEN regexp_full_match(gc_count_text, '[+-]?[0-9]+') THEN TRY_CAST(gc_count_text AS BIGINT) END AS gc_count,
       CASE WHEN regexp_full_match(gc_time_text, '[+-]?[0-9]+') THEN TRY_CAST(gc_time_text AS BIGINT) END AS gc_time_millis,
       CASE WHEN regexp_full_match(heap_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
            THEN TRY_CAST(heap_text AS DOUBLE) END AS mem_heap_used_m
FROM v),
errors AS (SELECT DISTINCT topic, "partition", "offset", host, class_name, information,
                  event_time + INTERVAL 8 HOUR AS event_time  -- the wall time read as UTC
           FROM service_logs WHERE level IN ('ERROR', 'FATAL'))
SELECT e.topic, e."partition", e."offset", e.host, e.event_time, e.class_name, e.information, s.topic AS sample_topic,
       s."partition" AS sample_partition, s."offset" AS sample_offset, epoch_ms(e.event_time) - s."timestamp" AS sample_age_ms,
       s.gc_count, s.gc_time_millis, s.mem_heap_used_m
FROM errors e JOIN samples s ON s.host = e.host AND abs(epoch_ms(e.event_time) - s."timestamp") <= 600000
