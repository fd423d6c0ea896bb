WITH RECURSIVE reached(id, origin) AS (
    SELECT id, id FROM rid_to_id
    UNION
    SELECT peer, origin FROM reached JOIN adjacent USING (id) WHERE origin < peer)
SELECT id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY id
