WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER pair + INTERVAL 15 MINUTES, true) AS opens
    FROM talk
    WHERE ts BETWEEN recorded_at - INTERVAL 1 HOUR AND recorded_at + INTERVAL 1 HOUR
    WINDOW pair AS (PARTITION BY src_mac, dst_mac ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_mac, dst_mac ORDER BY ts) AS number
    FROM marked)
SELECT src_mac, dst_mac, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS reading_count, avg(bandwidth) AS bandwidth
FROM numbered
GROUP BY src_mac, dst_mac, number
