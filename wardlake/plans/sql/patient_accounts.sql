SELECT p.*,
    coalesce(cost, 0)::DECIMAL(28, 2) AS total_treatment_cost,
    coalesce(billed, 0)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(paid, 0)::DECIMAL(28, 2) AS total_paid_amount,
    coalesce(billed - paid, 0)::DECIMAL(28, 2) AS total_pending_amount
FROM patient_directory p
LEFT JOIN (SELECT patient_id, sum(cost) AS cost FROM silver_treatments GROUP BY ALL) USING (patient_id)
LEFT JOIN (
    SELECT patient_id, sum(amount) AS billed, sum(if(lower(payment_status) = 'paid', amount, 0)) AS paid
    FROM silver_billing
    GROUP BY ALL
) USING (patient_id)
