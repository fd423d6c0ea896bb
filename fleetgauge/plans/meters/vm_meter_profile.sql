SELECT resource_id, date_trunc('hour', ts) AS hour_start,
       avg(coalesce(counter_volume, 0)) FILTER (counter_name = 'cpu_util') AS cpu_util,
       avg(coalesce(counter_volume, 0)) FILTER (counter_name = 'memory_used') AS memory_used,
       max(counter_volume) FILTER (counter_name = 'net_out_bytes') AS net_out_bytes,
       max(counter_volume) FILTER (counter_name = 'disk_write_bytes') AS disk_write_bytes
FROM reading
WHERE resource_id IS NOT NULL AND ts IS NOT NULL
  AND counter_name IN ('cpu_util', 'memory_used', 'net_out_bytes', 'disk_write_bytes')
GROUP BY ALL
