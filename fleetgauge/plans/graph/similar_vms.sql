WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS degree FROM adjacent)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared_peers,
       count(*) / (a.degree + b.degree - count(*)) AS similarity
FROM sized a JOIN sized b ON a.peer = b.peer AND a.id < b.id
WHERE a.degree >= 3 AND b.degree >= 3
GROUP BY a.id, b.id, a.degree, b.degree
HAVING 5 * count(*) >= 3 * (a.degree + b.degree - count(*))
