-- uses: envelopes, service_logs
WITH t AS (
  SELECT topic, host, event_time,
         list_filter(string_split(extra_information, chr(10)),
                     lambda l: regexp_matches(l, '[^ \t\r]'))[1] AS first_line
  FROM service_logs
  WHERE regexp_matches(extra_information, '[^ \t\r\n]'))
SELECT topic, trim(split_part(first_line, ':', 1), ' ' || chr(9) || chr(13)) AS signature,
       count(*) AS traces, count(DISTINCT host) AS hosts, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM t GROUP BY ALL
