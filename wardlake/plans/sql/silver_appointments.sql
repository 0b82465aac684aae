SELECT
    coalesce(trim(COLUMNS(['appointment_id', 'patient_id', 'doctor_id']), ' '), 'Unknown') AS "\0",
    appointment_date,
    coalesce(trim(status, ' '), 'Unknown') AS status,
    coalesce(start_minute, 0) AS start_minute,
    coalesce(duration_minutes, 0) AS duration_minutes,
    booked_at,
    coalesce(trim(COLUMNS(['follow_up_of', 'reason_for_visit']), ' '), 'Unknown') AS "\0"
FROM (SELECT DISTINCT * FROM appointments WHERE trim(patient_id, ' ') <> '')
