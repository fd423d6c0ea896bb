SELECT centre_id, source, target, bandwidth FROM ego_link
