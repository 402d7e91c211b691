-- uses: envelopes, service_logs
WITH records AS (SELECT DISTINCT ON (topic, "partition", "offset") *,
                        hd.y <> '' AND hd.mo BETWEEN '01' AND '12' AND hd.d BETWEEN '01' AND '31'
                        AND hd.h <= '23' AND hd.mi <= '59' AND hd.s <= '59' AS starts
                 FROM service_parsed),
placed AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY topic, host, path
                                                          ORDER BY arrival_time, "partition", "offset") AS line
           FROM records),
rest AS (SELECT topic, host, path, line, count(*) AS records,
                string_agg(chr(10) || message, '' ORDER BY arrival_time, "partition", "offset") FILTER (WHERE NOT starts) AS text
         FROM placed WHERE line > 0 GROUP BY ALL),
first_records AS (SELECT p.topic, p."partition", p."offset", r.records, coalesce(r.text, '') AS text
                  FROM placed p JOIN rest r USING (topic, host, path, line) WHERE p.starts),
logs AS (SELECT DISTINCT * FROM service_logs)
SELECT topic, "partition", "offset", host, path, date, start_time, level, thread_name, class_name, line_number,
       information, extra_information || text AS extra_information, event_time, records
FROM logs JOIN first_records USING (topic, "partition", "offset")
