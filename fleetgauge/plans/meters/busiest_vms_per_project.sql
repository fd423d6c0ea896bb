SELECT project, sample_date,
       row_number() OVER (PARTITION BY project, sample_date
                          ORDER BY round(cpu_util, 6) DESC, rid)::INT AS place,
       rid, cpu_util
FROM (SELECT project, ts::DATE AS sample_date, rid, avg(volume) AS cpu_util
      FROM cpu JOIN vm USING (rid) WHERE project IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
