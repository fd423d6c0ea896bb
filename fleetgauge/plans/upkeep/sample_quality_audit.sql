SELECT counter_name, date_trunc('hour', recorded_at) AS arrival_hour, count(*) AS row_count,
       count(*) FILTER (resource_id IS NULL) AS null_resource,
       count(*) FILTER (counter_volume IS NULL) AS null_volume,
       count(*) FILTER (ts IS NULL) AS null_ts,
       count(*) FILTER (resource_id IS NOT NULL AND rid IS NULL) AS unknown_resource,
       count(*) FILTER (counter_name = 'cpu_util' AND (counter_volume < 0 OR counter_volume > 100))
           AS out_of_range,
       count(*) FILTER (recorded_at > ts + INTERVAL 10 MINUTES) AS late_rows,
       count(*) FILTER (recorded_at < ts) AS early_rows
FROM reading LEFT JOIN vm ON rid = resource_id
GROUP BY ALL
