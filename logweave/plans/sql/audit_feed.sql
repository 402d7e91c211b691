-- uses: envelopes, audit_events
SELECT CAST(NULL AS VARCHAR) AS key,
       CAST(json_object('time', "time", 'allowed', allowed, 'ugi', ugi, 'ip', ip, 'cmd', cmd,
                        'dst', dst, 'perm', perm, 'proto', proto) AS VARCHAR) AS value
FROM audit_events
