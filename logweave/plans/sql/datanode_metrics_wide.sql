-- uses: envelopes, metric_records
WITH p AS (SELECT *, string_split(replace(data, ' ', ''), ',') AS pairs FROM metric_records
           WHERE record_name = 'dfs.datanode' AND contains(path, 'hadoop-metrics-datanode')),
q AS (SELECT *,
  list_filter(pairs, lambda x: x = 'Hostname' OR starts_with(x, 'Hostname='))[-1] AS p_hostname,
  list_filter(pairs, lambda x: x = 'FlushNanosNumOps' OR starts_with(x, 'FlushNanosNumOps='))[-1] AS p_flush_nanos_num_ops,
  list_filter(pairs, lambda x: x = 'FlushNanosAvgTime' OR starts_with(x, 'FlushNanosAvgTime='))[-1] AS p_flush_nanos_avg_time,
  list_filter(pairs, lambda x: x = 'BytesWritten' OR starts_with(x, 'BytesWritten='))[-1] AS p_bytes_written,
  list_filter(pairs, lambda x: x = 'BytesRead' OR starts_with(x, 'BytesRead='))[-1] AS p_bytes_read,
  list_filter(pairs, lambda x: x = 'BlocksWritten' OR starts_with(x, 'BlocksWritten='))[-1] AS p_blocks_written,
  list_filter(pairs, lambda x: x = 'BlocksRead' OR starts_with(x, 'BlocksRead='))[-1] AS p_blocks_read,
  list_filter(pairs, lambda x: x = 'HeartbeatsNumOps' OR starts_with(x, 'HeartbeatsNumOps='))[-1] AS p_heartbeats_num_ops,
  list_filter(pairs, lambda x: x = 'HeartbeatsAvgTime' OR starts_with(x, 'HeartbeatsAvgTime='))[-1] AS p_heartbeats_avg_time FROM p),
t AS (SELECT *,
  CASE WHEN strpos(p_hostname, '=') > 0 THEN substr(p_hostname, strpos(p_hostname, '=') + 1) END AS t_hostname,
  CASE WHEN strpos(p_flush_nanos_num_ops, '=') > 0 THEN substr(p_flush_nanos_num_ops, strpos(p_flush_nanos_num_ops, '=') + 1) END AS t_flush_nanos_num_ops,
  CASE WHEN strpos(p_flush_nanos_avg_time, '=') > 0 THEN substr(p_flush_nanos_avg_time, strpos(p_flush_nanos_avg_time, '=') + 1) END AS t_flush_nanos_avg_time,
  CASE WHEN strpos(p_bytes_written, '=') > 0 THEN substr(p_bytes_written, strpos(p_bytes_written, '=') + 1) END AS t_bytes_written,
  CASE WHEN strpos(p_bytes_read, '=') > 0 THEN substr(p_bytes_read, strpos(p_bytes_read, '=') + 1) END AS t_bytes_read,
  CASE WHEN strpos(p_blocks_written, '=') > 0 THEN substr(p_blocks_written, strpos(p_blocks_written, '=') + 1) END AS t_blocks_written,
  CASE WHEN strpos(p_blocks_read, '=') > 0 THEN substr(p_blocks_read, strpos(p_blocks_read, '=') + 1) END AS t_blocks_read,
  CASE WHEN strpos(p_heartbeats_num_ops, '=') > 0 THEN substr(p_heartbeats_num_ops, strpos(p_heartbeats_num_ops, '=') + 1) END AS t_heartbeats_num_ops,
  CASE WHEN strpos(p_heartbeats_avg_time, '=') > 0 THEN substr(p_heartbeats_avg_time, strpos(p_heartbeats_avg_time, '=') + 1) END AS t_heartbeats_avg_time FROM q),
v AS (SELECT *,
  CASE WHEN regexp_full_match(t_flush_nanos_num_ops, '[+-]?[0-9]+') THEN TRY_CAST(t_flush_nanos_num_ops AS BIGINT) END AS v_flush_nanos_num_ops,
  CASE WHEN regexp_full_match(t_flush_nanos_avg_time, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_flush_nanos_avg_time AS DOUBLE) END AS v_flush_nanos_avg_time,
  CASE WHEN regexp_full_match(t_bytes_written, '[+-]?[0-9]+') THEN TRY_CAST(t_bytes_written AS BIGINT) END AS v_bytes_written,
  CASE WHEN regexp_full_match(t_bytes_read, '[+-]?[0-9]+') THEN TRY_CAST(t_bytes_read AS BIGINT) END AS v_bytes_read,
  CASE WHEN regexp_full_match(t_blocks_written, '[+-]?[0-9]+') THEN TRY_CAST(t_blocks_written AS BIGINT) END AS v_blocks_written,
  CASE WHEN regexp_full_match(t_blocks_read, '[+-]?[0-9]+') THEN TRY_CAST(t_blocks_read AS BIGINT) END AS v_blocks_read,
  CASE WHEN regexp_full_match(t_heartbeats_num_ops, '[+-]?[0-9]+') THEN TRY_CAST(t_heartbeats_num_ops AS BIGINT) END AS v_heartbeats_num_ops,
  CASE WHEN regexp_full_match(t_heartbeats_avg_time, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_heartbeats_avg_time AS DOUBLE) END AS v_heartbeats_avg_time FROM t)
SELECT topic, "partition", "offset", "timestamp", coalesce(t_hostname, '') AS hostname,
  CASE WHEN p_flush_nanos_num_ops IS NULL THEN 0 ELSE v_flush_nanos_num_ops END AS flush_nanos_num_ops,
  CASE WHEN p_flush_nanos_avg_time IS NULL THEN 0.0 ELSE v_flush_nanos_avg_time END AS flush_nanos_avg_time,
  CASE WHEN p_bytes_written IS NULL THEN 0 ELSE v_bytes_written END AS bytes_written,
  CASE WHEN p_bytes_read IS NULL THEN 0 ELSE v_bytes_read END AS bytes_read,
  CASE WHEN p_blocks_written IS NULL THEN 0 ELSE v_blocks_written END AS blocks_written,
  CASE WHEN p_blocks_read IS NULL THEN 0 ELSE v_blocks_read END AS blocks_read,
  CASE WHEN p_heartbeats_num_ops IS NULL THEN 0 ELSE v_heartbeats_num_ops END AS heartbeats_num_ops,
  CASE WHEN p_heartbeats_avg_time IS NULL THEN 0.0 ELSE v_heartbeats_avg_time END AS heartbeats_avg_time
FROM v WHERE (p_flush_nanos_num_ops IS NULL OR v_flush_nanos_num_ops IS NOT NULL) AND (p_flush_nanos_avg_time IS NULL OR v_flush_nanos_avg_time IS NOT NULL) AND (p_bytes_written IS NULL OR v_bytes_written IS NOT NULL) AND (p_bytes_read IS NULL OR v_bytes_read IS NOT NULL) AND (p_blocks_written IS NULL OR v_blocks_written IS NOT NULL) AND (p_blocks_read IS NULL OR v_blocks_read IS NOT NULL) AND (p_heartbeats_num_ops IS NULL OR v_heartbeats_num_ops IS NOT NULL) AND (p_heartbeats_avg_time IS NULL OR v_heartbeats_avg_time IS NOT NULL)
