-- uses: envelopes, metric_records, datanode_flush
WITH kept AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM datanode_flush
              WHERE has_avg AND isfinite(flush_nanos_avg_time)),
nodes AS (SELECT host, "timestamp" - ("timestamp" % 86400000) AS day_start_ms, count(*) AS samples,
                 avg(flush_nanos_avg_time) AS mean_flush_time FROM kept GROUP BY ALL),
fleet AS (SELECT day_start_ms, median(mean_flush_time) AS fleet_median FROM nodes GROUP BY ALL)
SELECT host, day_start_ms, samples, mean_flush_time, fleet_median FROM nodes JOIN fleet USING (day_start_ms)
WHERE mean_flush_time > 3 * fleet_median
