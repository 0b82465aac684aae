SELECT d.*, coalesce(minutes / 60, 0) AS booked_hours, coalesce(minutes / slots, 0) AS mean_minutes
FROM doctor_directory d
LEFT JOIN (SELECT doctor_id, sum(duration_minutes) AS minutes, count(*) AS slots FROM silver_appointments GROUP BY ALL)
    USING (doctor_id)
