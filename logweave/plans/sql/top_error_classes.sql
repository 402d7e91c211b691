-- uses: envelopes, service_logs
WITH c AS (SELECT topic, class_name, count(*) AS errors FROM service_logs
           WHERE level IN ('ERROR', 'FATAL') GROUP BY ALL)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY errors DESC, class_name) AS INTEGER) AS rank,
       class_name, errors
FROM c QUALIFY rank <= 10
