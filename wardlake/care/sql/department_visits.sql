-- The dated silver appointments, with their month and their doctor's one department.
SELECT a.*, date_trunc('month', appointment_date)::DATE AS visit_month, coalesce(branch, 'Unknown') AS department
FROM silver_appointments a
LEFT JOIN (SELECT doctor_id, min(hospital_branch) AS branch FROM silver_doctors GROUP BY ALL) USING (doctor_id)
WHERE appointment_date IS NOT NULL
