WITH series AS (
    SELECT hostname, rid, hour_start, avg(volume) AS v
    FROM cpu JOIN vm USING (rid) WHERE isfinite(volume) GROUP BY ALL)
SELECT hostname, a.rid AS rid_a, b.rid AS rid_b, count(*) AS hour_count,
       corr(a.v, b.v) AS correlation
FROM series a JOIN series b USING (hostname, hour_start)
WHERE a.rid < b.rid
GROUP BY hostname, a.rid, b.rid
HAVING hour_count >= 12 AND round(correlation, 6) >= 0.7
   AND least(max(a.v) - min(a.v), max(b.v) - min(b.v)) >= 1e-6
