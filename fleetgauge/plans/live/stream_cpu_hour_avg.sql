SELECT resource_id, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(back) AS window_start,
       count(*) AS sample_count, avg(volume) AS cpu_util
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM cpu)
WHERE ts BETWEEN recorded_at - INTERVAL 1 HOUR AND recorded_at + INTERVAL 1 HOUR
GROUP BY ALL
