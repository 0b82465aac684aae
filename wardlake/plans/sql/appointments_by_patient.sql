SELECT patient_id, count(DISTINCT appointment_id) AS total_appointments FROM silver_appointments GROUP BY ALL
