WITH RECURSIVE
vertex AS (
    SELECT id, count(dst) AS out_degree, count(*) OVER () AS n
    FROM rid_to_id LEFT JOIN arc ON src = id GROUP BY id),
state(step, id, score) AS (
    SELECT 0, id, 1::DOUBLE / n FROM vertex
    UNION ALL
    SELECT step + 1, id, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0) + unspent / n)
    FROM (SELECT *, sum(CASE WHEN out_degree = 0 THEN score ELSE 0 END) OVER () AS unspent
          FROM state JOIN vertex USING (id))
    LEFT JOIN (SELECT dst AS id, sum(score / out_degree) AS inflow
               FROM state JOIN vertex USING (id) JOIN arc ON src = id GROUP BY dst) USING (id)
    WHERE step < 20)
SELECT id, score FROM state WHERE step = 20
