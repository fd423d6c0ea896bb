SELECT rid, project, user_name, cpu_util, coalesce(peak, 0) AS peak_bandwidth
FROM (SELECT rid, avg(volume) AS cpu_util FROM cpu GROUP BY rid)
JOIN vm USING (rid)
LEFT JOIN (SELECT rid, max(coalesce(bandwidth, 0)) AS peak
           FROM flow JOIN nic ON mac = src_mac GROUP BY rid) USING (rid)
WHERE round(cpu_util, 6) < 3 AND coalesce(peak, 0) < 100
