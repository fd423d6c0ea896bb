SELECT resource_id, ts, count(*) OVER last_hour AS sample_count,
       avg(volume) OVER last_hour AS cpu_util
FROM cpu
WINDOW last_hour AS (PARTITION BY resource_id ORDER BY ts
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY resource_id, ts) = 1
