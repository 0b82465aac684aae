SELECT run_id, run_timestamp, dq_pct AS overall_dq_pct FROM run_totals ORDER BY run_timestamp, run_id
