SELECT known.rid, vm.rid IS NOT NULL AS has_info, project, user_name, hostname,
       (SELECT min(id) FROM rid_to_id i WHERE i.rid = known.rid) AS id,
       (SELECT count(*) FROM rid_to_id i WHERE i.rid = known.rid) AS id_count,
       (SELECT string_agg(mac, ',' ORDER BY mac) FROM nic WHERE nic.rid = known.rid) AS macs
FROM (SELECT rid FROM vm UNION SELECT rid FROM rid_to_id UNION SELECT rid FROM nic) known
LEFT JOIN vm ON vm.rid = known.rid
