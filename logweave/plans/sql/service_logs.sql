-- uses: envelopes, service_logs
SELECT topic, "partition", "offset", host, path, date, start_time, level, thread_name, class_name,
       line_number, information, extra_information, event_time
FROM service_logs
