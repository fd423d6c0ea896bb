SELECT sid, packet_id, src_ip, ts,
       count(*) OVER (PARTITION BY sid, src_ip ORDER BY epoch_us(ts)
                      RANGE BETWEEN rate_seconds::BIGINT * 1000000 PRECEDING AND CURRENT ROW)
           AS window_count,
       rule_action
FROM packet p JOIN inspect_rules r
    ON (r.protocol IS NULL OR r.protocol = p.protocol)
   AND (r.dst_port IS NULL OR r.dst_port = p.dst_port)
   AND (r.tcp_flags IS NULL OR r.tcp_flags = p.tcp_flags)
WHERE rate_count IS NOT NULL AND rate_seconds > 0 AND src_ip IS NOT NULL AND ts IS NOT NULL
QUALIFY window_count > rate_count
