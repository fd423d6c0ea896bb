WITH alert AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY src_ip ORDER BY ts) + INTERVAL 60 SECONDS,
                       true) AS opens
    FROM syn_rate WHERE rate > 10),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY ts) AS incident FROM alert)
SELECT src_ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alert_count,
       max(rate) AS peak_rate, count(DISTINCT dst_ip) AS victim_count
FROM numbered
GROUP BY src_ip, incident
