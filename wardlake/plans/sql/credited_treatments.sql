SELECT appointment_id, treatment_id, cost, a.patient_id, paths
FROM silver_treatments
LEFT JOIN (
    SELECT appointment_id, patient_id, count(*) AS paths FROM silver_appointments GROUP BY ALL
) a USING (appointment_id)
