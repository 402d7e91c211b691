-- uses: envelopes, audit_events
SELECT 'action_count' AS topic, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM audit_events
