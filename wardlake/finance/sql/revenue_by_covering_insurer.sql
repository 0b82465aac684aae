WITH covered AS (
    SELECT b.*, (
        SELECT trim(insurance_provider, ' ')
        FROM coverage_changes c
        WHERE nullif(trim(c.patient_id, ' '), '') = b.patient_id AND c.changed_at::DATE <= b.bill_date
        ORDER BY changed_at DESC, change_id DESC
        LIMIT 1
    ) AS insurer
    FROM silver_billing b
    WHERE bill_date IS NOT NULL
)
SELECT coalesce(insurer, 'Unknown') AS insurance_provider, date_trunc('month', bill_date)::DATE AS bill_month,
    count(*) AS bill_rows, sum(amount)::DECIMAL(28, 2) AS billed_amount,
    sum(if(lower(payment_status) = 'paid', amount, 0))::DECIMAL(28, 2) AS paid_amount,
    paid_amount::DOUBLE / nullif(billed_amount, 0) AS collection_rate
FROM covered
GROUP BY 1, 2
