-- uses: envelopes
WITH e AS (SELECT * FROM service_env UNION ALL SELECT * FROM audit_env UNION ALL SELECT * FROM jmx_env)
SELECT e.topic, e."partition", e."offset", r.family, e.message, e.host, e.path
FROM e JOIN topic_routes r ON r.topic = e.topic
