SELECT src_id AS src, dst_id AS dst, sum(bandwidth) AS bandwidth, 'vm_comm' AS link_type
FROM resolved_pair
GROUP BY src_id, dst_id
