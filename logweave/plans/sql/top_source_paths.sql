-- uses: envelopes, audit_events
WITH c AS (SELECT src, count(*) AS n FROM audit_events WHERE allowed GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY n DESC, src) AS INTEGER) AS rank, src, n
FROM c QUALIFY rank <= 20
