SELECT hostname, hour_start, count(*) AS vm_count, sum(size)::BIGINT AS vcpus,
       sum(size * mean / 100) AS busy_vcpus
FROM (SELECT rid, hostname, hour_start, coalesce(vcpus, 0) AS size, avg(volume) AS mean
      FROM cpu JOIN vm USING (rid) WHERE hostname IS NOT NULL GROUP BY ALL)
GROUP BY ALL
