SELECT sid, rule_action, match_text, count(packet_id) AS match_count,
       count(hostile) AS labelled_count, avg(hostile) AS hostile_share
FROM inspect_rules r
LEFT JOIN (FROM packet LEFT JOIN packet_labels USING (packet_id)) p
  ON (r.protocol IS NULL OR r.protocol = p.protocol)
 AND (r.dst_port IS NULL OR r.dst_port = p.dst_port)
 AND (r.tcp_flags IS NULL OR r.tcp_flags = p.tcp_flags)
 AND CASE WHEN ignore_case
          THEN contains(folded, translate(match_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'))
          ELSE contains(payload, match_text) END
WHERE match_text <> ''
GROUP BY sid, rule_action, match_text
