SELECT src_ip, date_trunc('second', ts) - to_seconds(back) AS window_start, count(*) AS syn_count
FROM (SELECT *, unnest([0, 1]) AS back FROM syn)
WHERE ts BETWEEN recorded_at - INTERVAL 1 HOUR AND recorded_at + INTERVAL 1 HOUR
GROUP BY ALL
HAVING count(*) > 10
