SELECT sid, packet_id,
       CASE WHEN ignore_case
            THEN strpos(folded, translate(match_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                      'abcdefghijklmnopqrstuvwxyz'))
            ELSE strpos(payload, match_text) END::INT AS first_position,
       rule_action, msg
FROM packet p JOIN inspect_rules r
    ON (r.protocol IS NULL OR r.protocol = p.protocol)
   AND (r.dst_port IS NULL OR r.dst_port = p.dst_port)
   AND (r.tcp_flags IS NULL OR r.tcp_flags = p.tcp_flags)
WHERE match_text <> '' AND first_position > 0
