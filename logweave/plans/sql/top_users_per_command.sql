-- uses: envelopes, audit_events
WITH c AS (SELECT cmd, ugi, count(*) AS n FROM audit_events WHERE allowed GROUP BY ALL)
SELECT cmd, CAST(row_number() OVER (PARTITION BY cmd ORDER BY n DESC, ugi) AS INTEGER) AS rank, ugi, n
FROM c QUALIFY rank <= 3
