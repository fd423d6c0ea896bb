SELECT counter_name, ts::DATE AS sample_date, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, sum(coalesce(counter_volume, 0)) AS volume_sum,
       max(first_arrival) AS last_recorded_at
FROM (SELECT resource_id, counter_name, counter_type, counter_volume, ts,
             count(*) AS copies, min(recorded_at) AS first_arrival
      FROM reading WHERE ts IS NOT NULL GROUP BY ALL)
GROUP BY ALL
