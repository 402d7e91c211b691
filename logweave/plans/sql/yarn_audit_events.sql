-- uses: envelopes
WITH y AS (
  SELECT topic, "partition", "offset",
         regexp_extract(message,
           '([0-9]{4})-?([0-9]{2})-([0-9]{2})(?:[ \t]+|T)([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{1,3})[ \t]+\[([0-9]+)\][ \t]+-[ \t]+(\w+)[ \t]+\[([^:\r\n]*:[^\r\n]*?)@(\w*|\?)\][ \t]+-[ \t]+([^\r\n]*)',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'ms', 'st', 'lvl', 'br', 'ln', 'info']) AS hd
  FROM audit_env
  WHERE regexp_replace(path, '/+$', '') = 'rm-audit.log' OR ends_with(regexp_replace(path, '/+$', ''), '/rm-audit.log')
),
b AS (
  SELECT *, regexp_extract(hd.info, '(?s)USER=(.*?)(?:[ \t]+IP=(.*?))?[ \t]+OPERATION=(.*?)[ \t]+TARGET=(.*?)[ \t]+RESULT=([^ \t]*)',
                           ['user', 'ip', 'operation', 'target', 'result']) AS f,
         CASE WHEN regexp_matches(hd.info, '[ \t]APPID=') THEN regexp_extract(hd.info, '[ \t]APPID=([^ \t]*)', 1) END AS app_id
  FROM y
  WHERE hd.y <> '' AND try_strptime(hd.y || '-' || hd.mo || '-' || hd.d, '%Y-%m-%d') IS NOT NULL
)
SELECT topic, "partition", "offset",
       epoch_ms(make_timestamp(CAST(hd.y AS BIGINT), CAST(hd.mo AS BIGINT), CAST(hd.d AS BIGINT),
                               CAST(hd.h AS BIGINT), CAST(hd.mi AS BIGINT), CAST(hd.s AS DOUBLE))) + CAST(hd.ms AS BIGINT) AS "time",
       make_timestamp((epoch_ms(make_timestamp(CAST(hd.y AS BIGINT), CAST(hd.mo AS BIGINT), CAST(hd.d AS BIGINT),
                               CAST(hd.h AS BIGINT), CAST(hd.mi AS BIGINT), CAST(hd.s AS DOUBLE))) + CAST(hd.ms AS BIGINT)) * 1000) AS event_time,
       f.user AS "user", nullif(f.ip, '') AS ip, f.operation AS operation, f.target AS target, f.result AS result, app_id
FROM b WHERE f.result <> ''
