SELECT src_mac, dst_mac, reading_count, bandwidth FROM recent_pair
