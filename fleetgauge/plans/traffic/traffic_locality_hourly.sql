WITH link AS (
    SELECT hour_start, s.rid AS src, d.rid AS dst, sum(mean) AS bandwidth
    FROM (SELECT src_mac, dst_mac, date_trunc('hour', ts) AS hour_start, avg(bandwidth) AS mean
          FROM talk WHERE ts IS NOT NULL GROUP BY ALL)
    JOIN nic s ON s.mac = src_mac JOIN nic d ON d.mac = dst_mac GROUP BY ALL)
SELECT hour_start,
       CASE WHEN src = dst THEN 'same_vm'
            WHEN s.hostname = d.hostname THEN 'same_host'
            WHEN s.region_name IS NULL OR d.region_name IS NULL THEN 'unknown'
            WHEN s.region_name = d.region_name THEN 'same_region'
            ELSE 'cross_region' END AS reach,
       count(*) AS link_count, sum(bandwidth) AS bandwidth
FROM link LEFT JOIN vm s ON s.rid = src LEFT JOIN vm d ON d.rid = dst
GROUP BY ALL
