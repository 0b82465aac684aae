WITH t AS (
    SELECT * FROM silver_treatments
    QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY appointment_id, treatment_type) = 1
), a AS (
    SELECT * FROM silver_appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY patient_id, doctor_id, appointment_date) = 1
), p AS (
    SELECT patient_id, min(insurance_provider) AS insurance_provider FROM silver_patients GROUP BY ALL
), d AS (
    SELECT doctor_id, min(hospital_branch) AS department FROM silver_doctors GROUP BY ALL
)
SELECT bill_id, bill_date, amount, payment_status, t.appointment_id, treatment_type, a.patient_id, a.doctor_id,
    appointment_date, insurance_provider, department
FROM silver_billing b
LEFT JOIN t ON t.treatment_id = b.treatment_id
LEFT JOIN a ON a.appointment_id = t.appointment_id
LEFT JOIN p ON p.patient_id = a.patient_id
LEFT JOIN d ON d.doctor_id = a.doctor_id
