SELECT packet_id, rid, src_ip, protocol, dst_port, ts
FROM packet JOIN nic ON mac = dst_mac
ANTI JOIN covering USING (packet_id, rid)
