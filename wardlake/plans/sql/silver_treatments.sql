SELECT
    coalesce(
        trim(COLUMNS(['treatment_id', 'appointment_id', 'patient_id', 'doctor_id', 'treatment_type']), ' '), 'Unknown'
    ) AS "\0",
    coalesce(cost, 0) AS cost,
    day AS treatment_date,
    coalesce(trim(description, ' '), 'Unknown') AS description
FROM (SELECT DISTINCT * FROM treatments)
LEFT JOIN text_dates ON text = treatment_date
