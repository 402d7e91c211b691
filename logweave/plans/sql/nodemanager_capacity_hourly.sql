-- uses: envelopes, metric_records
WITH p AS (SELECT host, "timestamp", string_split(replace(data, ' ', ''), ',') AS pairs
           FROM metric_records WHERE record_name = 'yarn.NodeManagerMetrics'),
t AS (SELECT host, "timestamp",
        list_filter(pairs, lambda x: x = 'AllocatedGB' OR starts_with(x, 'AllocatedGB='))[-1] AS a,
        list_filter(pairs, lambda x: x = 'AvailableGB' OR starts_with(x, 'AvailableGB='))[-1] AS v,
        list_filter(pairs, lambda x: x = 'ContainersFailed' OR starts_with(x, 'ContainersFailed='))[-1] AS f
      FROM p),
x AS (SELECT host, "timestamp",
        CASE WHEN strpos(a, '=') > 0 THEN substr(a, strpos(a, '=') + 1) END AS alloc_text,
        CASE WHEN strpos(v, '=') > 0 THEN substr(v, strpos(v, '=') + 1) END AS avail_text,
        CASE WHEN strpos(f, '=') > 0 THEN substr(f, strpos(f, '=') + 1) END AS failed_text
      FROM t),
n AS (SELECT host, "timestamp",
        CASE WHEN regexp_full_match(alloc_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(alloc_text AS DOUBLE) END AS allocated_gb,
        CASE WHEN regexp_full_match(avail_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(avail_text AS DOUBLE) END AS available_gb,
        CASE WHEN regexp_full_match(failed_text, '[+-]?[0-9]+') THEN TRY_CAST(failed_text AS BIGINT) END AS containers_failed
      FROM x)
SELECT host, "timestamp" - ("timestamp" % 3600000) AS hour_start_ms, count(*) AS samples,
       avg(allocated_gb) FILTER (WHERE NOT isnan(allocated_gb)) AS mean_allocated_gb,
       avg(available_gb) FILTER (WHERE NOT isnan(available_gb)) AS mean_available_gb,
       max(containers_failed) AS max_containers_failed
FROM n GROUP BY ALL
