WITH segment AS (
    SELECT * FROM packet
    WHERE protocol = 'tcp' AND dst_port = 80 AND payload <> '' AND src_ip IS NOT NULL
      AND src_port IS NOT NULL AND dst_ip IS NOT NULL AND tcp_seq IS NOT NULL
    QUALIFY packet_id = min(packet_id) OVER (PARTITION BY src_ip, src_port, dst_ip, tcp_seq))
SELECT src_ip, src_port, dst_ip, sid, count(*) AS segment_count,
       NOT bool_or(contains(folded, text)) AS split_only
FROM segment, forbidden
GROUP BY src_ip, src_port, dst_ip, sid, text
HAVING contains(string_agg(folded, '' ORDER BY tcp_seq), text)
