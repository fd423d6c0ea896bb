SELECT src_mac, dst_mac, src_id, dst_id, src_known, dst_known, bandwidth FROM resolved_pair
