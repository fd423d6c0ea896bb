-- Peeling: each step raises k to the least remaining degree and removes the vertices at or below.
WITH RECURSIVE peeled(id, k, stays) AS (
    SELECT id, 0::BIGINT, true FROM rid_to_id
    UNION ALL
    SELECT id, greatest(k, min(degree) OVER ()), degree > greatest(k, min(degree) OVER ())
    FROM (SELECT v.id, v.k, count(p.id) AS degree
          FROM peeled v
          LEFT JOIN adjacent a ON a.id = v.id
          LEFT JOIN peeled p ON p.id = a.peer AND p.stays
          WHERE v.stays GROUP BY v.id, v.k))
SELECT id, k::INT AS core_number FROM peeled WHERE NOT stays
