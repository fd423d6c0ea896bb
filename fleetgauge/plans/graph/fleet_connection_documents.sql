SELECT vmid, coalesce(vms, 0) AS vm_count, coalesce(links, 0) AS link_count,
       coalesce(total, 0) AS bandwidth
FROM centre
LEFT JOIN (SELECT centre_id, count(*) AS vms FROM ego_member GROUP BY ALL) USING (centre_id)
LEFT JOIN (SELECT centre_id, count(*) AS links, sum(bandwidth) AS total
           FROM ego_link GROUP BY ALL) USING (centre_id)
