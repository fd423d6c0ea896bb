WITH opened AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM packet a
        WHERE a.protocol = 'tcp' AND a.tcp_flags IN ('A', 'PA')
          AND a.src_ip = s.src_ip AND a.src_port = s.src_port
          AND a.dst_ip = s.dst_ip AND a.dst_port = s.dst_port
          AND a.ts BETWEEN s.ts AND s.ts + INTERVAL 5 SECONDS) AS half_open
    FROM syn s
    WHERE src_port IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL)
SELECT dst_ip, dst_port, date_trunc('hour', ts) AS hour_start, count(*) AS syn_count,
       count(*) FILTER (half_open) AS half_open_count,
       count(DISTINCT src_ip) FILTER (half_open) AS half_open_sources
FROM opened
GROUP BY ALL
