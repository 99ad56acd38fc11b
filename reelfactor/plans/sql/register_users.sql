SELECT user_name, user_id, pos, val, is_new FROM names_after_registration
