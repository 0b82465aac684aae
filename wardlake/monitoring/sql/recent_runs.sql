SELECT * FROM run_totals ORDER BY run_timestamp DESC, run_id DESC LIMIT 7
