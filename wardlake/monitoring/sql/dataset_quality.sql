SELECT dataset, duplicate_record_count, null_record_count, rejected_record_count, silver_record_count,
    data_quality_percentage
FROM latest_datasets
