WITH known AS (SELECT rid FROM vm UNION SELECT rid FROM rid_to_id UNION SELECT rid FROM nic)
SELECT 'no_info' AS finding, rid AS subject, 0::BIGINT AS row_count
FROM known ANTI JOIN vm USING (rid)
UNION ALL SELECT 'no_id', rid, 0 FROM known ANTI JOIN rid_to_id USING (rid)
UNION ALL SELECT 'no_mac', rid, 0 FROM known ANTI JOIN nic USING (rid)
UNION ALL SELECT 'repeated_info', rid, count(*) FROM vm_info GROUP BY rid HAVING count(*) > 1
UNION ALL SELECT 'several_ids', rid, count(*) FROM rid_to_id GROUP BY rid HAVING count(*) > 1
UNION ALL SELECT 'shared_mac', mac, count(*) FROM nic GROUP BY mac HAVING count(*) > 1
UNION ALL SELECT 'unattached_mac', mac, 0 FROM mac_to_rid ANTI JOIN nic USING (mac)
