SELECT appointment_date, status, hospital_branch AS department,
    count(DISTINCT appointment_id) AS total_appointments,
    count(DISTINCT appointment_id) FILTER (lower(status) = 'completed') AS completed_appointments,
    count(DISTINCT appointment_id) FILTER (lower(status) = 'cancelled') AS cancelled_appointments
FROM silver_appointments LEFT JOIN silver_doctors USING (doctor_id)
GROUP BY ALL
