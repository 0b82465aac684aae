SELECT name, coalesce(total, 0)::BIGINT AS value
FROM (
    SELECT 'Valid Records', sum(silver_record_count) FROM latest_run_rows
    UNION ALL SELECT 'Rejected Records', sum(rejected_record_count) FROM latest_run_rows
    UNION ALL SELECT 'Duplicate Records', sum(duplicate_record_count) FROM latest_run_rows
    UNION ALL SELECT 'Null Records', sum(null_record_count) FROM latest_run_rows
) slices(name, total)
