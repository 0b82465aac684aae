SELECT gold_table, row_count FROM mart_totals
