SELECT rid, window_start, syn_count, cpu_util
FROM (SELECT rid, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, count(*) AS syn_count
      FROM packet JOIN nic ON mac = dst_mac
      WHERE protocol = 'tcp' AND tcp_flags = 'S'
        AND ts BETWEEN recorded_at - INTERVAL 1 HOUR AND recorded_at + INTERVAL 1 HOUR
      GROUP BY ALL)
LEFT JOIN (SELECT rid, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, avg(volume) AS cpu_util
           FROM cpu
           WHERE ts BETWEEN recorded_at - INTERVAL 1 HOUR AND recorded_at + INTERVAL 1 HOUR
           GROUP BY ALL) USING (rid, window_start)
WHERE syn_count > 10
