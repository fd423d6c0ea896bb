SELECT id, rid AS vmid, cpu_util AS cpu_utilization, project, user_name, hostname
FROM ego_member JOIN centre USING (centre_id)
WHERE centre.vmid = 'b94f62d7-18ce-4a35-8e71-f109207d679a'
