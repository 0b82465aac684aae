WITH given AS (
    SELECT a.doctor_id, count(DISTINCT t.treatment_id) AS total, sum(t.cost) AS cost
    FROM silver_treatments t JOIN silver_appointments a USING (appointment_id)
    GROUP BY ALL
)
SELECT d.*,
    coalesce(o.total_appointments, 0) AS total_appointments,
    coalesce(o.completed_appointments, 0) AS completed_appointments,
    coalesce(o.cancelled_appointments, 0) AS cancelled_appointments,
    coalesce(given.total, 0) AS total_treatments,
    coalesce(cost, 0)::DECIMAL(28, 2) AS total_treatment_revenue
FROM doctor_directory d
LEFT JOIN outcomes_by_doctor o USING (doctor_id)
LEFT JOIN given USING (doctor_id)
