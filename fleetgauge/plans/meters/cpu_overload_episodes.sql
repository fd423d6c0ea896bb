WITH point AS (SELECT resource_id, ts, max(volume) AS v FROM cpu GROUP BY ALL),
marked AS (
    SELECT *, coalesce(lag(v) OVER series >= 90
                       AND ts <= lag(ts) OVER series + INTERVAL 15 MINUTES, false) AS continues
    FROM point WINDOW series AS (PARTITION BY resource_id ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY resource_id ORDER BY ts) AS run
    FROM marked WHERE v >= 90)
SELECT resource_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS reading_count, avg(v) AS cpu_avg
FROM numbered
GROUP BY resource_id, run
HAVING max(ts) >= min(ts) + INTERVAL 20 MINUTES
