WITH state AS (
    SELECT mac, CASE WHEN bool_or(has_id AND has_info AND has_cpu) THEN 'complete'
                     WHEN bool_or(has_id AND has_info) THEN 'no_cpu'
                     WHEN bool_or(has_id) THEN 'no_info'
                     ELSE 'no_id' END AS state
    FROM (SELECT mac, rid IN (SELECT rid FROM rid_to_id) AS has_id,
                 rid IN (SELECT rid FROM vm) AS has_info,
                 rid IN (SELECT rid FROM recent_cpu) AS has_cpu
          FROM nic)
    GROUP BY mac)
SELECT coalesce(s.state, 'unlisted') AS src_state, coalesce(d.state, 'unlisted') AS dst_state,
       count(*) AS pair_count, sum(bandwidth) AS bandwidth
FROM recent_pair LEFT JOIN state s ON s.mac = src_mac LEFT JOIN state d ON d.mac = dst_mac
GROUP BY ALL
