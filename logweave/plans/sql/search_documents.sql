-- uses: envelopes, service_logs
SELECT topic, "partition", "offset", host, path, date || '+0800' AS "time", start_time, level,
       thread_name, class_name, line_number, information, extra_information
FROM service_logs
