SELECT table_name, duplicate_count FROM table_profile
