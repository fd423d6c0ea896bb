WITH load AS (
    SELECT rid, hour_start, avg(volume) AS y FROM cpu WHERE isfinite(volume) GROUP BY ALL),
incoming AS (
    SELECT rid, hour_start, sum(mean) AS x
    FROM (SELECT src_mac, dst_mac, date_trunc('hour', ts) AS hour_start, avg(bandwidth) AS mean
          FROM talk WHERE isfinite(bandwidth) GROUP BY ALL)
    JOIN nic ON mac = dst_mac GROUP BY ALL)
SELECT rid, count(*) AS hour_count,
       CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-6 THEN corr(y, x) END AS correlation,
       CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-6 THEN regr_slope(y, x) END AS slope
FROM load JOIN incoming USING (rid, hour_start)
GROUP BY rid
HAVING count(*) >= 6
