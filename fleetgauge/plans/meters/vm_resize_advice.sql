SELECT rid, project, vcpus, cpu_p95, min(size) AS advised_vcpus
FROM (SELECT rid, list_sort(list(volume))[(95 * count(*) + 99) // 100] AS cpu_p95
      FROM cpu WHERE isfinite(volume) GROUP BY rid)
JOIN vm USING (rid)
JOIN (SELECT 1::BIGINT << range AS size FROM range(40)) ON size >= vcpus * least(cpu_p95, 100) / 70
WHERE vcpus > 0
GROUP BY rid, project, vcpus, cpu_p95 HAVING min(size) <> vcpus
