WITH seen AS (
    SELECT rule_id, count(*) AS packet_count,
           CASE WHEN count(protocol) = count(*) AND count(DISTINCT protocol) = 1
                THEN min(protocol) END AS protocol,
           CASE WHEN count(dst_port) = count(*) THEN min(dst_port) END AS port_min,
           CASE WHEN count(dst_port) = count(*) THEN max(dst_port) END AS port_max,
           CASE WHEN count(address) = count(*) THEN min(address) END AS lowest,
           max(address) AS highest
    FROM (SELECT DISTINCT rule_id, packet_id FROM covering)
    JOIN packet USING (packet_id) LEFT JOIN ip_value ON text = src_ip
    GROUP BY rule_id),
enclosed AS (
    SELECT rule_id, 32 - min(bits) AS length, (lowest >> min(bits)) << min(bits) AS network
    FROM seen JOIN range(33) host_bits(bits) ON lowest >> bits = highest >> bits
    GROUP BY rule_id, lowest)
SELECT rule_id, group_id, seen.protocol, seen.port_min, seen.port_max,
       printf('%d.%d.%d.%d/%d', network >> 24, (network >> 16) % 256, (network >> 8) % 256,
              network % 256, length) AS remote_ip_prefix,
       packet_count
FROM seen JOIN allow_rules USING (rule_id) LEFT JOIN enclosed USING (rule_id)
