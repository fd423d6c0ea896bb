WITH point AS (SELECT resource_id, epoch_us(ts) AS t, avg(volume) AS v FROM cpu GROUP BY ALL),
step AS (
    SELECT *, lead(t) OVER series AS next_t, lead(v) OVER series AS next_v
    FROM point WINDOW series AS (PARTITION BY resource_id ORDER BY t))
SELECT resource_id, make_timestamp(t) AS grid_ts, v AS cpu_util, false AS interpolated
FROM point WHERE t % 600000000 = 0
UNION ALL
SELECT resource_id, make_timestamp(g), v + (next_v - v) * ((g - t) / (next_t - t)), true
FROM (SELECT *, unnest(range((t // 600000000 + 1) * 600000000, next_t, 600000000)) AS g
      FROM step WHERE next_t - t <= 1800000000)
