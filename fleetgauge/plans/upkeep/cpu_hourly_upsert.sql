SELECT resource_id, hour_start, count(*) AS sample_count,
       avg(volume) AS cpu_avg, min(volume) AS cpu_min, max(volume) AS cpu_max
FROM cpu
GROUP BY ALL
