WITH target AS (
    SELECT DISTINCT src_ip, date_trunc('hour', ts) AS hour_start, dst_ip, dst_port
    FROM syn WHERE dst_ip IS NOT NULL AND dst_port IS NOT NULL)
SELECT src_ip, hour_start, max(ports) AS max_ports, max(hosts) AS max_hosts,
       count(*) AS target_count
FROM (SELECT *, count(*) OVER (PARTITION BY src_ip, hour_start, dst_ip) AS ports,
             count(*) OVER (PARTITION BY src_ip, hour_start, dst_port) AS hosts
      FROM target)
GROUP BY src_ip, hour_start
HAVING max_ports >= 20 OR max_hosts >= 20
