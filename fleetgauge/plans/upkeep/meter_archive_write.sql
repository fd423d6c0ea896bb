SELECT counter_name, date_trunc('hour', ts) AS hour_start, count(*) AS row_count,
       count(DISTINCT resource_id) AS resource_count,
       sum(coalesce(counter_volume, 0)) AS volume_sum
FROM reading
WHERE ts IS NOT NULL
GROUP BY ALL
