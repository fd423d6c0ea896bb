SELECT packet_id, sid, rid, project, src_ip, ts
FROM packet
JOIN forbidden ON contains(folded, text)
LEFT JOIN nic ON mac = dst_mac
LEFT JOIN vm USING (rid)
WHERE protocol = 'tcp' AND dst_port = 80
