SELECT window_start, s.id AS src, d.id AS dst, sum(mean) AS bandwidth
FROM (SELECT time_bucket(INTERVAL 2 HOURS, ts) AS window_start, src_mac, dst_mac,
             avg(bandwidth) AS mean
      FROM talk WHERE ts IS NOT NULL GROUP BY ALL)
JOIN mac_id s ON s.mac = src_mac JOIN mac_id d ON d.mac = dst_mac
GROUP BY ALL
