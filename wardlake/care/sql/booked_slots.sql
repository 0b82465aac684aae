SELECT DISTINCT appointment_id, doctor_id, appointment_date, start_minute::BIGINT AS opens,
    start_minute::BIGINT + duration_minutes AS closes
FROM department_visits
WHERE duration_minutes > 0 AND lower(status) <> 'cancelled' AND doctor_id NOT IN ('Unknown', '')
