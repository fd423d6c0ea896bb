SELECT id, coalesce(peers, 0) AS degree, coalesce(closed, 0) AS triangles,
       CASE WHEN degree < 2 THEN 0 ELSE triangles / (degree * (degree - 1) / 2) END AS clustering
FROM rid_to_id
LEFT JOIN (SELECT id, count(*) AS peers FROM adjacent GROUP BY id) USING (id)
LEFT JOIN (SELECT a.id, count(*) AS closed
           FROM adjacent a
           JOIN adjacent b ON b.id = a.id AND a.peer < b.peer
           JOIN adjacent c ON c.id = a.peer AND c.peer = b.peer
           GROUP BY a.id) USING (id)
