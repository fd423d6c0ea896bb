WITH load AS (
    SELECT project, slot, sum(mean) AS load
    FROM (SELECT src_mac, dst_mac, time_bucket(INTERVAL 5 MINUTES, ts) AS slot,
                 avg(bandwidth) AS mean
          FROM talk WHERE ts IS NOT NULL GROUP BY ALL)
    JOIN (SELECT DISTINCT mac, project FROM nic JOIN vm USING (rid)) ON mac = src_mac
    WHERE project IS NOT NULL GROUP BY ALL),
listed AS (
    SELECT project, list(load) AS loads,
           (SELECT count(DISTINCT time_bucket(INTERVAL 5 MINUTES, ts)) FROM flow) AS n
    FROM load GROUP BY project)
SELECT project, len(loads) AS active_slots,
       list_sort(list_resize(loads, n, 0))[(95 * n + 99) // 100] AS bandwidth_p95,
       list_sort(list_resize(loads, n, 0))[n] AS bandwidth_peak
FROM listed
