WITH RECURSIVE level(id, hops, via_id) USING KEY (id) AS (
    SELECT centre_id, 0, NULL::BIGINT FROM centre
    WHERE vmid = 'b94f62d7-18ce-4a35-8e71-f109207d679a'
    UNION ALL
    SELECT peer, min(hops) + 1, min(id)
    FROM level JOIN adjacent USING (id)
    WHERE peer NOT IN (SELECT id FROM recurring.level)
    GROUP BY peer)
SELECT id, hops, via_id FROM level
