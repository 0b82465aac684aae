WITH visits AS (
    SELECT patient_id, count(DISTINCT appointment_id) AS total,
        count(DISTINCT appointment_id) FILTER (lower(status) = 'completed') AS completed
    FROM silver_appointments
    GROUP BY ALL
), given AS (
    SELECT a.patient_id, count(DISTINCT t.treatment_id) AS total, sum(t.cost) AS cost
    FROM silver_treatments t JOIN silver_appointments a USING (appointment_id)
    GROUP BY ALL
), bills AS (
    SELECT a.patient_id, sum(amount) AS billed,
        sum(amount) FILTER (lower(payment_status) = 'paid') AS paid,
        sum(amount) FILTER (lower(payment_status) <> 'paid') AS pending
    FROM silver_billing b
    JOIN silver_treatments t USING (treatment_id)
    JOIN silver_appointments a ON a.appointment_id = t.appointment_id
    GROUP BY ALL
)
SELECT patient_id, first_name || ' ' || last_name AS patient_name, gender, insurance_provider,
    coalesce(visits.total, 0) AS total_appointments,
    coalesce(completed, 0) AS completed_appointments,
    coalesce(given.total, 0) AS total_treatments,
    coalesce(cost, 0)::DECIMAL(28, 2) AS total_treatment_cost,
    coalesce(billed, 0)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(paid, 0)::DECIMAL(28, 2) AS total_paid_amount,
    coalesce(pending, 0)::DECIMAL(28, 2) AS total_pending_amount
FROM silver_patients
LEFT JOIN visits USING (patient_id)
LEFT JOIN given USING (patient_id)
LEFT JOIN bills USING (patient_id)
