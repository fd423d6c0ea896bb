WITH sound AS (
    SELECT * FROM rule
    WHERE (remote_ip_prefix IS NULL OR first_ip IS NOT NULL)
      AND NOT coalesce(port_min > port_max, false)),
containment AS (
    SELECT a.group_id, b.rule_id AS wide, a.rule_id AS narrow
    FROM sound a JOIN sound b ON b.group_id = a.group_id AND b.rule_id <> a.rule_id
    WHERE (b.protocol IS NULL OR b.protocol = a.protocol)
      AND (b.port_min IS NULL OR b.port_min <= a.port_min)
      AND (b.port_max IS NULL OR b.port_max >= a.port_max)
      AND (b.remote_ip_prefix IS NULL OR (b.first_ip <= a.first_ip AND b.last_ip >= a.last_ip)))
SELECT c.narrow AS rule_id, c.group_id, min(c.wide) AS replaced_by
FROM containment c LEFT JOIN containment back ON back.wide = c.narrow AND back.narrow = c.wide
WHERE back.wide IS NULL OR c.wide < c.narrow
GROUP BY ALL
