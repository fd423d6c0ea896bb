SELECT mac, id FROM mac_id
