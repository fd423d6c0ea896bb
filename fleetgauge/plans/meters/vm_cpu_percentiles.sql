SELECT resource_id, n AS sample_count, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(95 * n + 99) // 100] AS p95, sorted[(99 * n + 99) // 100] AS p99,
       sorted[n] AS cpu_max
FROM (SELECT resource_id, count(*) AS n, list(volume ORDER BY volume) AS sorted
      FROM cpu GROUP BY resource_id)
