-- Service-log lines of topics containing _log, wall time read at +08:00.
service_parsed AS (
  SELECT e.*,
         regexp_extract(message,
           '(?s)^(.*?)([0-9]{4})-?([0-9]{2})-([0-9]{2})(?:[ \t]+|T)([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{1,3})[ \t]+\[([0-9]+)\][ \t]+-[ \t]+(\w+)[ \t]+\[([^:\r\n]*:[^\r\n]*?)@(\w*|\?)\][ \t]+-[ \t]+([^\r\n]*)(.*)$',
           ['pre', 'y', 'mo', 'd', 'h', 'mi', 's', 'ms', 'st', 'lvl', 'br', 'ln', 'info', 'extra']) AS hd
  FROM service_env e
  WHERE contains(topic, '_log')
),
service_logs AS (
  SELECT topic, "partition", "offset", host, path,
         hd.y || '-' || hd.mo || '-' || hd.d || ' ' || hd.h || ':' || hd.mi || ':' || hd.s || ',' || hd.ms AS date,
         TRY_CAST(hd.st AS BIGINT) AS start_time,
         hd.lvl AS level,
         regexp_extract(hd.br, '^(.*):[^:]*$', 1) AS thread_name,
         regexp_extract(hd.br, '([^:]*)$', 1) AS class_name,
         hd.ln AS line_number,
         hd.info AS information,
         hd.extra AS extra_information,
         make_timestamp((epoch_ms(make_timestamp(CAST(hd.y AS BIGINT), CAST(hd.mo AS BIGINT), CAST(hd.d AS BIGINT),
                                                 CAST(hd.h AS BIGINT), CAST(hd.mi AS BIGINT), CAST(hd.s AS DOUBLE)))
                         + CAST(hd.ms AS BIGINT) - 8 * 3600000) * 1000) AS event_time
  FROM service_parsed
  WHERE hd.y <> ''
    AND try_strptime(hd.y || '-' || hd.mo || '-' || hd.d, '%Y-%m-%d') IS NOT NULL
)
