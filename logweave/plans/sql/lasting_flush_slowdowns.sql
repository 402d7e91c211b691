-- uses: envelopes, metric_records, datanode_flush
WITH samples AS (SELECT DISTINCT topic, "partition", "offset", host, "timestamp" AS sampled, flush_nanos_avg_time AS v
                 FROM datanode_flush WHERE has_avg AND isfinite(flush_nanos_avg_time)),
ends AS (SELECT host, min(sampled) AS first_at, max(sampled) AS last_at FROM samples GROUP BY host),
candidates AS (SELECT DISTINCT host, sampled AS c FROM samples JOIN ends USING (host)
               WHERE sampled - first_at >= 86400000 AND last_at - sampled >= 86400000),
splits AS (SELECT k.host, k.c, favg(v) FILTER (WHERE sampled < c) AS mean_before, favg(v) FILTER (WHERE sampled >= c) AS mean_after,
                  var_pop(v) FILTER (WHERE sampled < c) * count(*) FILTER (WHERE sampled < c)
                  + var_pop(v) FILTER (WHERE sampled >= c) * count(*) FILTER (WHERE sampled >= c) AS squares
           FROM candidates k JOIN samples s USING (host) GROUP BY ALL)
SELECT host, c AS change_ms, mean_before, mean_after, mean_after >= 1.5 * mean_before AS slowed
FROM splits QUALIFY row_number() OVER (PARTITION BY host ORDER BY squares, c) = 1
