SELECT 'vm' AS kind, id, rid AS vmid, cpu_util AS cpu_utilization, project, user_name, hostname
FROM ego_member JOIN centre USING (centre_id)
WHERE centre.vmid = '7c1e0b52-3a94-4d6f-9b08-52d1a6c3e84f'
UNION ALL BY NAME
SELECT 'link' AS kind, source, target, bandwidth
FROM ego_link JOIN centre USING (centre_id)
WHERE centre.vmid = '7c1e0b52-3a94-4d6f-9b08-52d1a6c3e84f'
