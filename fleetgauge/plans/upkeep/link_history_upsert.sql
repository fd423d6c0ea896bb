SELECT src_mac, dst_mac, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS reading_count,
       last(bandwidth ORDER BY ts, bandwidth) AS last_bandwidth
FROM talk
WHERE ts IS NOT NULL
GROUP BY ALL
