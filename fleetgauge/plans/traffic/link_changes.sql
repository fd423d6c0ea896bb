WITH earlier AS (
    SELECT s.id AS src, d.id AS dst, sum(mean) AS bandwidth
    FROM (SELECT src_mac, dst_mac, avg(bandwidth) AS mean FROM talk
          WHERE ts >= '2024-12-31 20:30:00' AND ts < '2024-12-31 22:30:00' GROUP BY ALL)
    JOIN mac_id s ON s.mac = src_mac JOIN mac_id d ON d.mac = dst_mac
    GROUP BY ALL)
SELECT src, dst,
       CASE WHEN b.bandwidth IS NULL THEN 'new' WHEN a.bandwidth IS NULL THEN 'gone' ELSE 'kept'
       END AS status,
       b.bandwidth AS bandwidth_before, a.bandwidth AS bandwidth_after
FROM earlier b FULL JOIN recent_link a USING (src, dst)
