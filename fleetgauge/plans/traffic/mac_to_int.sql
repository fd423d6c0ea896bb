SELECT mac, mac_number FROM mac_value
