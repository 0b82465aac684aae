WITH unpaid AS (
    SELECT patient_id, amount, DATE '2024-12-31' - bill_date AS age
    FROM silver_billing
    WHERE amount > 0 AND lower(payment_status) <> 'paid' AND coalesce(age, 0) >= 0
)
SELECT lower(coalesce(provider, 'Unknown')) AS insurer, count(*) AS open_rows,
    sum(if(age <= 30, amount, 0))::DECIMAL(28, 2) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, amount, 0))::DECIMAL(28, 2) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, amount, 0))::DECIMAL(28, 2) AS days_61_90,
    sum(if(age > 90, amount, 0))::DECIMAL(28, 2) AS days_over_90,
    sum(if(age IS NULL, amount, 0))::DECIMAL(28, 2) AS undated,
    sum(amount)::DECIMAL(28, 2) AS total_open
FROM unpaid
LEFT JOIN (SELECT patient_id, min(insurance_provider) AS provider FROM silver_patients GROUP BY ALL) USING (patient_id)
GROUP BY 1
