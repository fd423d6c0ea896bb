SELECT resource_id, ts AS last_seen,
       lead(ts) OVER (PARTITION BY resource_id ORDER BY ts) AS resumed_at
FROM (SELECT DISTINCT resource_id, ts FROM cpu
      WHERE ts BETWEEN recorded_at - INTERVAL 1 HOUR AND recorded_at + INTERVAL 1 HOUR)
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > ts + INTERVAL 30 MINUTES
