-- uses: envelopes, audit_events
WITH kept AS (SELECT DISTINCT topic, "partition", "offset", "time", ugi, cmd, src, dst FROM audit_events WHERE allowed),
events AS (SELECT *, row_number() OVER (ORDER BY "time", topic, "partition", "offset") AS id FROM kept),
changes AS (SELECT id AS at_id, cmd AS change, src AS from_path, dst AS to_path FROM events
            WHERE starts_with(src, '/') AND (cmd = 'delete' OR (cmd = 'rename' AND starts_with(dst, '/')))),
walk AS (WITH RECURSIVE walk AS (
  SELECT id, src AS path, id - 1 AS reached, 0 AS renames FROM events
  UNION ALL
  SELECT id, CASE WHEN change = 'rename' THEN to_path || substr(path, length(from_path) + 1) END, at_id,
         renames + CASE WHEN change = 'rename' THEN 1 ELSE 0 END
  FROM walk JOIN changes ON at_id > reached AND (path = from_path OR starts_with(path, from_path || '/'))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY at_id) = 1)
  SELECT * FROM walk)
SELECT topic, "partition", "offset", "time", ugi, cmd, src, w.path AS present_path, w.renames
FROM events JOIN (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY reached DESC) = 1) w USING (id)
