WITH used AS (
    SELECT resource_id AS rid, counter_name, counter_volume AS v, ts
    FROM reading
    WHERE resource_id IS NOT NULL AND ts IS NOT NULL AND coalesce(isfinite(counter_volume), true)
      AND counter_name IN ('cpu_util', 'net_out_bytes', 'disk_write_bytes')),
active_hour AS (
    SELECT rid, date_trunc('hour', ts) AS hour_start, avg(coalesce(v, 0)) AS mean
    FROM used WHERE counter_name = 'cpu_util' GROUP BY ALL),
step AS (
    SELECT *, lag(v) OVER (PARTITION BY rid, counter_name ORDER BY ts) AS v_before
    FROM (SELECT rid, counter_name, ts, max(v) AS v
          FROM used WHERE counter_name <> 'cpu_util' AND v IS NOT NULL GROUP BY ALL)),
item AS (
    SELECT rid, ts::DATE AS usage_date FROM used
    UNION ALL BY NAME
    SELECT rid, hour_start::DATE AS usage_date, mean FROM active_hour
    UNION ALL BY NAME
    SELECT rid, ts::DATE AS usage_date, counter_name,
           CASE WHEN v < v_before THEN v ELSE v - v_before END AS increase
    FROM step)
SELECT project, usage_date, count(mean) AS vm_hours,
       coalesce(sum(vcpus) FILTER (mean IS NOT NULL), 0)::BIGINT AS vcpu_hours,
       coalesce(sum(vcpus * mean / 100), 0) AS busy_vcpu_hours,
       coalesce(sum(increase) FILTER (counter_name = 'net_out_bytes'), 0) AS net_out_bytes,
       coalesce(sum(increase) FILTER (counter_name = 'disk_write_bytes'), 0) AS disk_write_bytes
FROM item LEFT JOIN vm USING (rid)
GROUP BY ALL
