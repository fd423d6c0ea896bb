SELECT rule_id, group_id, count(DISTINCT packet_id) AS packet_count, max(ts) AS last_used
FROM allow_rules LEFT JOIN covering USING (rule_id)
GROUP BY rule_id, group_id
