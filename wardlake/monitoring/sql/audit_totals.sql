SELECT count(*) AS runs, coalesce(sum(bronze_records), 0)::BIGINT AS bronze_records,
    coalesce(sum(silver_records), 0)::BIGINT AS silver_records, max(run_timestamp) AS last_run_at
FROM run_totals
