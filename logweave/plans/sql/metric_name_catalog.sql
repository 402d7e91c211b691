-- uses: envelopes, metric_records
SELECT record_name, name, count(*) AS samples, count(number) AS numeric_samples, count(DISTINCT host) AS hosts
FROM metric_samples GROUP BY ALL
