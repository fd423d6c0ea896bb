WITH centred AS (
    SELECT *, quantile_disc(volume, 0.5) OVER (PARTITION BY resource_id) AS cpu_median
    FROM cpu WHERE isfinite(volume)),
spread AS (
    SELECT *, quantile_disc(abs(volume - cpu_median), 0.5) OVER (PARTITION BY resource_id) AS mad
    FROM centred)
SELECT DISTINCT resource_id, ts, volume AS cpu_util, cpu_median,
       0.6745::DOUBLE * (volume - cpu_median) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
