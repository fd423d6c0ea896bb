SELECT rid, port, count(DISTINCT rule_id) AS rule_count,
       bool_or(remote_ip_prefix IS NULL OR size = 4294967296) AS open_to_all, project
FROM (SELECT *, unnest([22, 3306]) AS port FROM rule)
JOIN vm_groups USING (group_id)
LEFT JOIN vm USING (rid)
WHERE coalesce(protocol = 'tcp', true)
  AND coalesce(port_min <= port, true) AND coalesce(port_max >= port, true)
  AND (remote_ip_prefix IS NULL OR first_ip < 10 * 16777216 OR last_ip >= 11 * 16777216)
GROUP BY rid, port, project
