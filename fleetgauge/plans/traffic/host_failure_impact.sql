SELECT hostname, vm_count, count(DISTINCT sender) AS dependent_vms,
       count(DISTINCT project) AS dependent_projects, coalesce(sum(bandwidth), 0) AS lost_bandwidth
FROM (SELECT hostname, count(*) AS vm_count FROM vm WHERE hostname IS NOT NULL GROUP BY hostname)
LEFT JOIN (
    SELECT receiver.hostname, sender.rid AS sender, sender.project, bandwidth
    FROM (SELECT src_mac, dst_mac, avg(bandwidth) AS bandwidth FROM talk GROUP BY ALL)
    JOIN nic s ON s.mac = src_mac JOIN vm sender ON sender.rid = s.rid
    JOIN nic d ON d.mac = dst_mac JOIN vm receiver ON receiver.rid = d.rid
    WHERE sender.hostname IS DISTINCT FROM receiver.hostname) USING (hostname)
GROUP BY hostname, vm_count
