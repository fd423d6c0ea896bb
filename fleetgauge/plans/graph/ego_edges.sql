SELECT source, target, bandwidth
FROM ego_link JOIN centre USING (centre_id)
WHERE centre.vmid = 'b94f62d7-18ce-4a35-8e71-f109207d679a'
