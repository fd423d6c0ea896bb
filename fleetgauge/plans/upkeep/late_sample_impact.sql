SELECT resource_id, hour_start, count(*) AS sample_count,
       count(*) FILTER (NOT seen) AS missed_count,
       avg(volume) FILTER (seen) AS reported_cpu, avg(volume) AS final_cpu
FROM (SELECT *, recorded_at <= hour_start + INTERVAL 1 HOUR AS seen FROM cpu)
GROUP BY resource_id, hour_start
HAVING missed_count > 0
