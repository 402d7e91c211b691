-- Every record of the three flows with its first error (NULL when accepted).
-- Records a flow filters out (other topics, other files) are left out.
rec_env AS (
  SELECT 'running' AS flow, topic, "partition", "offset", "timestamp", value FROM service_log_records
  WHERE contains(topic, '_log')
  UNION ALL SELECT 'audit', topic, "partition", "offset", "timestamp", value FROM audit_log_records
  UNION ALL SELECT 'jmx', topic, "partition", "offset", "timestamp", value FROM jmx_records
),
rec_checked AS (
  SELECT *,
         CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'bad_json'
              WHEN NOT (json_type(value) = 'OBJECT'
                        AND coalesce(json_type(value, '$.message') = 'VARCHAR', false)
                        AND coalesce(json_type(value, '$.host') = 'VARCHAR', false)
                        AND coalesce(json_type(value, '$.path') = 'VARCHAR', false)) THEN 'bad_envelope'
         END AS env_error,
         CASE WHEN json_valid(value) THEN value ->> '$.message' END AS message,
         CASE WHEN json_valid(value) THEN value ->> '$.path' END AS path
  FROM rec_env
),
rec_flow AS (
  SELECT * FROM rec_checked
  WHERE env_error IS NOT NULL
     OR flow = 'running'
     OR (flow = 'audit' AND (regexp_replace(path, '/+$', '') = 'hdfs-audit.log'
                             OR ends_with(regexp_replace(path, '/+$', ''), '/hdfs-audit.log')))
     OR (flow = 'jmx' AND contains(path, 'hadoop-metrics-datanode'))
),
rec_parsed AS (
  SELECT *,
         regexp_extract(message,
           '([0-9]{4})-?([0-9]{2})-([0-9]{2})(?:[ \t]+|T)([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{1,3})[ \t]+\[([0-9]+)\][ \t]+-[ \t]+(\w+)[ \t]+\[([^:\r\n]*:[^\r\n]*?)@(\w*|\?)\][ \t]+-[ \t]+([^\r\n]*)',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'ms', 'st', 'lvl', 'br', 'ln', 'info']) AS hd,
         strpos(message, ':') AS colon,
         regexp_extract(split_part(message, ':', 1), '^[ \t]*([0-9]+)[ \t]+([^ \t]+)[ \t]*$', ['ts', 'name']) AS mh,
         string_split(replace(substr(message, strpos(message, ':') + 1), ' ', ''), ',') AS pairs
  FROM rec_flow
),
rec_values AS (
  SELECT *,
         regexp_extract(hd.info,
           '(?s)allowed=(.*?)[ \t]+ugi=(.*?)[ \t]+ip=/(.*?)[ \t]+cmd=(.*?)[ \t]+src=(.*?)[ \t]+dst=(.*?)[ \t]+perm=(.*?)[ \t]+proto=([^ \t]*)',
           1) AS allowed_text,
         list_filter(pairs, lambda x: x = 'FlushNanosNumOps' OR starts_with(x, 'FlushNanosNumOps='))[-1] AS ops_pair,
         list_filter(pairs, lambda x: x = 'FlushNanosAvgTime' OR starts_with(x, 'FlushNanosAvgTime='))[-1] AS avg_pair
  FROM rec_parsed
),
rec_errors AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN env_error IS NOT NULL THEN env_error
              WHEN flow IN ('running', 'audit') AND (hd.y = '' OR hd.mo NOT BETWEEN '01' AND '12' OR hd.d NOT BETWEEN '01' AND '31'
                                                        OR hd.h > '23' OR hd.mi > '59' OR hd.s > '59') THEN 'bad_header'
              WHEN flow IN ('running', 'audit')
                   AND try_strptime(hd.y || '-' || hd.mo || '-' || hd.d, '%Y-%m-%d') IS NULL THEN 'bad_timestamp'
              WHEN flow = 'audit' AND lower(allowed_text) NOT IN ('true', 'false') THEN 'bad_audit_body'
              WHEN flow = 'jmx' AND NOT (colon > 0 AND mh.name <> '' AND TRY_CAST(mh.ts AS BIGINT) IS NOT NULL)
                   THEN 'bad_metric_header'
              WHEN flow = 'jmx' AND mh.name = 'dfs.datanode'
                   AND ((ops_pair IS NOT NULL
                         AND NOT coalesce(regexp_full_match(substr(ops_pair, strpos(ops_pair, '=') + 1), '[+-]?[0-9]+')
                                          AND strpos(ops_pair, '=') > 0
                                          AND TRY_CAST(substr(ops_pair, strpos(ops_pair, '=') + 1) AS BIGINT) IS NOT NULL, false))
                     OR (avg_pair IS NOT NULL
                         AND NOT coalesce(strpos(avg_pair, '=') > 0 AND regexp_full_match(substr(avg_pair, strpos(avg_pair, '=') + 1),
                                          '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)'), false)))
                   THEN 'bad_metric_value'
         END AS error
  FROM rec_values
)
