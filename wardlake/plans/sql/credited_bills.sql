SELECT treatment_id, bill_id, amount, t.patient_id, paths
FROM silver_billing
LEFT JOIN (
    SELECT treatment_id, a.patient_id, nullif(count(a.patient_id), 0) AS paths
    FROM silver_treatments LEFT JOIN silver_appointments a USING (appointment_id)
    GROUP BY treatment_id, a.patient_id
) t USING (treatment_id)
