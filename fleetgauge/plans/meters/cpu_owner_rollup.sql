WITH figure AS (
    SELECT rid, project, user_name, count(*) AS n, avg(volume) AS mean
    FROM cpu JOIN vm USING (rid) GROUP BY ALL)
SELECT CASE grouping(project, user_name) WHEN 0 THEN 'user' WHEN 1 THEN 'project' ELSE 'all'
       END AS scope,
       project, user_name, count(*) AS vm_count, sum(n)::BIGINT AS sample_count,
       avg(mean) AS cpu_util
FROM figure
GROUP BY ROLLUP (project, user_name)
HAVING count(*) > 0
