SELECT mac, mac_number, count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT src_mac AS mac, ts, true AS sent FROM flow
      UNION ALL SELECT dst_mac, ts, false FROM flow)
JOIN mac_value USING (mac)
ANTI JOIN mac_id USING (mac)
GROUP BY ALL
