SELECT table_name, null_cells FROM table_profile
