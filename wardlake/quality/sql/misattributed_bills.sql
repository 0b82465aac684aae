SELECT bill_id, b.patient_id AS billed_patient_id, a.patient_id AS visit_patient_id, max(amount) AS amount
FROM silver_billing b
JOIN silver_treatments t USING (treatment_id)
JOIN silver_appointments a ON a.appointment_id = t.appointment_id
WHERE b.patient_id NOT IN ('Unknown', '', a.patient_id)
GROUP BY ALL
