WITH link AS (
    SELECT s.rid AS src, d.rid AS dst, sum(mean) AS bandwidth
    FROM (SELECT src_mac, dst_mac, avg(bandwidth) AS mean FROM talk GROUP BY ALL)
    JOIN nic s ON s.mac = src_mac JOIN nic d ON d.mac = dst_mac GROUP BY ALL),
named AS (
    SELECT rid, 'host' AS layer, hostname AS name FROM vm
    UNION ALL SELECT rid, 'project', project FROM vm
    UNION ALL SELECT rid, 'region', region_name FROM vm)
SELECT s.layer, s.name AS src_name, d.name AS dst_name,
       count(*) AS link_count, sum(bandwidth) AS bandwidth
FROM link JOIN named s ON s.rid = src JOIN named d ON d.rid = dst AND d.layer = s.layer
WHERE s.name IS NOT NULL AND d.name IS NOT NULL
GROUP BY ALL
