-- Data-node flush rows from dfs.datanode records of data-node metrics files.
-- Per record the last pair of each wanted name is picked from the pair list.
flush_pairs AS (
  SELECT r.*,
         list_filter(string_split(replace(data, ' ', ''), ','),
                     lambda x: x = 'Hostname' OR starts_with(x, 'Hostname='))[-1] AS host_pair,
         list_filter(string_split(replace(data, ' ', ''), ','),
                     lambda x: x = 'FlushNanosNumOps' OR starts_with(x, 'FlushNanosNumOps='))[-1] AS ops_pair,
         list_filter(string_split(replace(data, ' ', ''), ','),
                     lambda x: x = 'FlushNanosAvgTime' OR starts_with(x, 'FlushNanosAvgTime='))[-1] AS avg_pair
  FROM metric_records r
  WHERE r.record_name = 'dfs.datanode' AND contains(r.path, 'hadoop-metrics-datanode')
),
flush_texts AS (
  SELECT *,
         CASE WHEN strpos(host_pair, '=') > 0 THEN substr(host_pair, strpos(host_pair, '=') + 1) END AS host_text,
         CASE WHEN strpos(ops_pair, '=') > 0 THEN substr(ops_pair, strpos(ops_pair, '=') + 1) END AS ops_text,
         CASE WHEN strpos(avg_pair, '=') > 0 THEN substr(avg_pair, strpos(avg_pair, '=') + 1) END AS avg_text
  FROM flush_pairs
),
flush_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ops_text, '[+-]?[0-9]+') THEN TRY_CAST(ops_text AS BIGINT) END AS ops_value,
         CASE WHEN regexp_full_match(avg_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(avg_text AS DOUBLE) END AS avg_value
  FROM flush_texts
),
datanode_flush AS (
  SELECT topic, "partition", "offset", arrival_time, "timestamp", host,
         coalesce(host_text, '') AS hostname,
         CASE WHEN ops_pair IS NULL THEN 0 ELSE ops_value END AS flush_nanos_num_ops,
         CASE WHEN avg_pair IS NULL THEN 0.0 ELSE avg_value END AS flush_nanos_avg_time,
         ops_pair IS NOT NULL AS has_ops, avg_pair IS NOT NULL AS has_avg
  FROM flush_typed
  WHERE (ops_pair IS NULL OR ops_value IS NOT NULL) AND (avg_pair IS NULL OR avg_value IS NOT NULL)
)
