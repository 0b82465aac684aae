SELECT nullif(fields[1], '') AS treatment_id, nullif(fields[2], '') AS appointment_id,
    nullif(fields[3], '') AS patient_id, nullif(fields[4], '') AS doctor_id, nullif(fields[5], '') AS treatment_type,
    CASE WHEN regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(fields[6] AS DECIMAL(18, 2)) END
        AS cost,
    nullif(fields[7], '') AS treatment_date, nullif(fields[8], '') AS description
FROM landing_records
WHERE source_file = 'treatments.csv'
