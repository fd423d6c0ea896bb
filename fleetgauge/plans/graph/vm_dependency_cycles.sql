WITH RECURSIVE path(origin, id) AS (
    SELECT src, dst FROM arc
    UNION
    SELECT origin, dst FROM path JOIN arc ON src = id)
SELECT there.origin AS id, min(there.id) AS cycle_id, count(*) AS cycle_size
FROM path there JOIN path back ON back.origin = there.id AND back.id = there.origin
GROUP BY there.origin
