WITH point AS (
    SELECT resource_id, counter_name, ts, max(counter_volume) AS v
    FROM reading
    WHERE counter_type = 'cumulative'
      AND resource_id IS NOT NULL AND ts IS NOT NULL AND counter_volume IS NOT NULL
    GROUP BY ALL),
step AS (
    SELECT *, lag(ts) OVER series AS ts_before, lag(v) OVER series AS v_before
    FROM point WINDOW series AS (PARTITION BY resource_id, counter_name ORDER BY ts))
SELECT resource_id, counter_name, ts,
       (epoch_us(ts) - epoch_us(ts_before)) / 1e6 AS elapsed_seconds,
       v < v_before AS was_reset,
       CASE WHEN was_reset THEN v ELSE v - v_before END AS increase,
       increase / elapsed_seconds AS rate
FROM step
WHERE ts_before IS NOT NULL
