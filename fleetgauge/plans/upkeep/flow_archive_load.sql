SELECT date_trunc('hour', recorded_at) AS arrival_hour,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN src_mac IS NULL OR dst_mac IS NULL THEN 'no_mac'
            WHEN s.mac_number IS NULL OR d.mac_number IS NULL THEN 'bad_mac'
            ELSE 'ok' END AS status,
       count(*) AS row_count, sum(coalesce(bandwidth, 0)) AS bandwidth_sum
FROM flow LEFT JOIN mac_value s ON s.mac = src_mac LEFT JOIN mac_value d ON d.mac = dst_mac
GROUP BY ALL
