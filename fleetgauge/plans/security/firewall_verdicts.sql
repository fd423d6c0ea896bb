WITH fired AS (
    SELECT packet_id, 5000000 AS sid FROM syn_rate WHERE rate > 10
    UNION ALL
    SELECT packet_id, sid FROM packet JOIN forbidden ON contains(folded, text)
    WHERE protocol = 'tcp' AND dst_port = 80)
SELECT packet_id,
       CASE WHEN min(sid) = 5000000 THEN 'drop' WHEN count(sid) > 0 THEN 'reject' ELSE 'pass'
       END AS verdict,
       coalesce(string_agg(sid::VARCHAR, ',' ORDER BY sid), '') AS sids
FROM packet LEFT JOIN fired USING (packet_id)
GROUP BY packet_id
