-- Metric records: head before the first colon is epoch digits and a name.
metric_heads AS (
  SELECT e.*, strpos(message, ':') AS colon,
         regexp_extract(split_part(message, ':', 1), '^[ \t]*([0-9]+)[ \t]+([^ \t]+)[ \t]*$',
                        ['ts', 'name']) AS mh
  FROM jmx_env e
),
metric_records AS (
  SELECT topic, "partition", "offset", arrival_time, TRY_CAST(mh.ts AS BIGINT) AS "timestamp",
         mh.name AS record_name, substr(message, colon + 1) AS data, host, path
  FROM metric_heads
  WHERE colon > 0 AND mh.name <> '' AND TRY_CAST(mh.ts AS BIGINT) IS NOT NULL
),
metric_pairs AS (
  SELECT r.*, u.elem, u.pos
  FROM metric_records r,
       LATERAL (SELECT unnest(string_split(replace(r.data, ' ', ''), ',')) AS elem,
                       generate_subscripts(string_split(replace(r.data, ' ', ''), ','), 1) - 1 AS pos) u
),
metric_samples AS (
  SELECT topic, "partition", "offset", arrival_time, "timestamp", record_name, host, path,
         CAST(pos AS INTEGER) AS pos,
         CASE WHEN strpos(elem, '=') > 0 THEN substr(elem, 1, strpos(elem, '=') - 1) ELSE elem END AS name,
         CASE WHEN strpos(elem, '=') > 0 THEN substr(elem, strpos(elem, '=') + 1) END AS text,
         CASE WHEN regexp_full_match(CASE WHEN strpos(elem, '=') > 0 THEN substr(elem, strpos(elem, '=') + 1) END,
                                     '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(substr(elem, strpos(elem, '=') + 1) AS DOUBLE) END AS number
  FROM metric_pairs
  WHERE elem <> ''
)
