SELECT table_name, missing_key_count FROM table_profile WHERE table_name = 'appointments'
