-- Envelopes of the three record tables: JSON objects whose message, host and
-- path are JSON strings.  CASE keeps the JSON functions away from values that
-- are not JSON.
service_env AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival_time,
         CASE WHEN json_valid(value) THEN value ->> '$.message' END AS message,
         CASE WHEN json_valid(value) THEN value ->> '$.host' END AS host,
         CASE WHEN json_valid(value) THEN value ->> '$.path' END AS path
  FROM service_log_records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND coalesce(json_type(value, '$.message') = 'VARCHAR', false)
                  AND coalesce(json_type(value, '$.host') = 'VARCHAR', false)
                  AND coalesce(json_type(value, '$.path') = 'VARCHAR', false)
             ELSE false END
),
audit_env AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival_time,
         CASE WHEN json_valid(value) THEN value ->> '$.message' END AS message,
         CASE WHEN json_valid(value) THEN value ->> '$.host' END AS host,
         CASE WHEN json_valid(value) THEN value ->> '$.path' END AS path
  FROM audit_log_records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND coalesce(json_type(value, '$.message') = 'VARCHAR', false)
                  AND coalesce(json_type(value, '$.host') = 'VARCHAR', false)
                  AND coalesce(json_type(value, '$.path') = 'VARCHAR', false)
             ELSE false END
),
jmx_env AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival_time,
         CASE WHEN json_valid(value) THEN value ->> '$.message' END AS message,
         CASE WHEN json_valid(value) THEN value ->> '$.host' END AS host,
         CASE WHEN json_valid(value) THEN value ->> '$.path' END AS path
  FROM jmx_records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND coalesce(json_type(value, '$.message') = 'VARCHAR', false)
                  AND coalesce(json_type(value, '$.host') = 'VARCHAR', false)
                  AND coalesce(json_type(value, '$.path') = 'VARCHAR', false)
             ELSE false END
)
