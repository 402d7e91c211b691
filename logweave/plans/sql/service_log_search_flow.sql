-- uses: envelopes, service_logs
SELECT DISTINCT ON (doc_id) topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR) AS doc_id, host, path, date || '+0800' AS "time", start_time, level,
       thread_name, class_name, line_number, information, extra_information
FROM service_logs
