SELECT id, rid, cpu_util, project, user_name, hostname
FROM recent_vm
FULL JOIN (SELECT src_id AS id FROM resolved_pair UNION SELECT dst_id FROM resolved_pair) USING (id)
