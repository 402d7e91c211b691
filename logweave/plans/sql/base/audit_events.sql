-- Audit events of the live audit file: header, calendar check, body (UTC).
audit_parsed AS (
  SELECT e.*,
         regexp_extract(message,
           '(?s)^(.*?)([0-9]{4})-?([0-9]{2})-([0-9]{2})(?:[ \t]+|T)([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{1,3})[ \t]+\[([0-9]+)\][ \t]+-[ \t]+(\w+)[ \t]+\[([^:\r\n]*:[^\r\n]*?)@(\w*|\?)\][ \t]+-[ \t]+([^\r\n]*)',
           ['pre', 'y', 'mo', 'd', 'h', 'mi', 's', 'ms', 'st', 'lvl', 'br', 'ln', 'info']) AS hd
  FROM audit_env e
  WHERE regexp_replace(path, '/+$', '') = 'hdfs-audit.log'
     OR ends_with(regexp_replace(path, '/+$', ''), '/hdfs-audit.log')
),
audit_bodies AS (
  SELECT p.*,
         regexp_extract(hd.info,
           '(?s)allowed=(.*?)[ \t]+ugi=(.*?)[ \t]+ip=/(.*?)[ \t]+cmd=(.*?)[ \t]+src=(.*?)[ \t]+dst=(.*?)[ \t]+perm=(.*?)[ \t]+proto=([^ \t]*)',
           ['allowed', 'ugi', 'ip', 'cmd', 'src', 'dst', 'perm', 'proto']) AS b
  FROM audit_parsed p
  WHERE hd.y <> ''
    AND try_strptime(hd.y || '-' || hd.mo || '-' || hd.d, '%Y-%m-%d') IS NOT NULL
),
audit_events AS (
  SELECT topic, "partition", "offset", arrival_time,
         epoch_ms(make_timestamp(CAST(hd.y AS BIGINT), CAST(hd.mo AS BIGINT), CAST(hd.d AS BIGINT),
                                 CAST(hd.h AS BIGINT), CAST(hd.mi AS BIGINT), CAST(hd.s AS DOUBLE)))
           + CAST(hd.ms AS BIGINT) AS "time",
         lower(b.allowed) = 'true' AS allowed,
         b.ugi AS ugi, b.ip AS ip, b.cmd AS cmd, b.src AS src, b.dst AS dst, b.perm AS perm,
         b.proto AS proto
  FROM audit_bodies
  WHERE lower(b.allowed) IN ('true', 'false')
)
