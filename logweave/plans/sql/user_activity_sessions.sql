-- uses: envelopes, audit_events
WITH ev AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", ugi, "time"
            FROM audit_events),
flagged AS (SELECT *, CASE WHEN lag("time") OVER w IS NULL OR "time" - lag("time") OVER w >= 1800000
                           THEN 1 ELSE 0 END AS start_flag
            FROM ev WINDOW w AS (PARTITION BY ugi ORDER BY "time", topic, "partition", "offset")),
numbered AS (SELECT *, sum(start_flag) OVER (PARTITION BY ugi ORDER BY "time", topic, "partition", "offset"
                                             ROWS UNBOUNDED PRECEDING) AS session_no FROM flagged)
SELECT ugi, min("time") AS session_start_ms, max("time") AS session_last_ms, count(*) AS actions
FROM numbered GROUP BY ugi, session_no
