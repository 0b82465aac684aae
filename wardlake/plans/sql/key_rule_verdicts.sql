SELECT table_name, if(missing_key_count > 0, 'FAILED', 'SUCCESS') AS pipeline_status,
    CASE WHEN missing_key_count > 0
        THEN 'Critical data quality failure: ' || missing_key_count || ' appointment record(s) have missing patient_id.'
    END AS error_message
FROM table_profile
