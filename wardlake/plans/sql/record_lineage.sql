WITH paths(measure, record_id, owner_id, amount) AS (
    SELECT 'patient_billed', bill_id, a.patient_id, amount
    FROM silver_billing
    LEFT JOIN silver_treatments t USING (treatment_id)
    LEFT JOIN silver_appointments a ON a.appointment_id = t.appointment_id
    UNION ALL
    SELECT unnest(['patient_cost', 'doctor_cost']), treatment_id, unnest([a.patient_id, a.doctor_id]), cost
    FROM silver_treatments LEFT JOIN silver_appointments a USING (appointment_id)
), members(measure, owner_id, is_member) AS (
    SELECT unnest(['patient_billed', 'patient_cost']), patient_id, true FROM silver_patients
    UNION SELECT 'doctor_cost', doctor_id, true FROM silver_doctors
)
SELECT measure, record_id, owner_id, count(*) AS paths, sum(amount)::DECIMAL(28, 2) AS credited,
    count(is_member) > 0 AS in_mart
FROM paths LEFT JOIN members USING (measure, owner_id)
GROUP BY measure, record_id, owner_id
