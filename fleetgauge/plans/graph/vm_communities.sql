WITH RECURSIVE
voter AS (SELECT id, peer FROM adjacent UNION ALL SELECT id, id FROM rid_to_id),
state(step, id, label) AS (
    SELECT 0, id, id FROM rid_to_id
    UNION ALL
    SELECT step + 1, id, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, voter.id, label, count(*) AS votes
          FROM voter JOIN state ON state.id = peer WHERE step < 10 GROUP BY ALL)
    GROUP BY step, id)
SELECT id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM state WHERE step = 10
