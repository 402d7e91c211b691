-- uses: envelopes, audit_events
WITH kept AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM audit_events WHERE allowed),
paths AS (SELECT topic, "partition", "offset", ugi, "time", list_filter(string_split(path, '/'), lambda x: x <> '') AS parts
          FROM (SELECT *, unnest([src, dst]) AS path FROM kept) WHERE starts_with(path, '/')),
inside AS (SELECT DISTINCT topic, "partition", "offset", ugi, "time",
                  '/' || array_to_string(parts[1:depth], '/') AS directory
           FROM (SELECT *, unnest(range(0, greatest(len(parts), 1))) AS depth FROM paths))
SELECT directory, count(*) AS actions, count(DISTINCT ugi) AS users, min("time") AS first_time, max("time") AS last_time
FROM inside GROUP BY directory
