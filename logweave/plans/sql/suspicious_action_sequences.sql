-- uses: envelopes, audit_events
WITH events AS (SELECT DISTINCT topic, "partition", "offset", ugi, ip, src, "time", cmd FROM audit_events
                WHERE allowed AND cmd IN ('create', 'rename', 'delete')),
renamed AS (SELECT *, CASE WHEN cmd = 'rename' THEN max(CASE WHEN cmd = 'create' THEN "time" END) OVER earlier END AS start_time
            FROM events
            WINDOW earlier AS (PARTITION BY ugi ORDER BY "time", topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
deleted AS (SELECT *, max(start_time) OVER (PARTITION BY ugi ORDER BY "time", topic, "partition", "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS chain_start
            FROM renamed)
SELECT topic, "partition", "offset", ugi, ip, src, "time", chain_start AS start_time
FROM deleted WHERE cmd = 'delete' AND "time" - chain_start <= 3600000
