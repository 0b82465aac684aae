SELECT payment_method,
    sum(total_billed_amount)::DECIMAL(28, 2) AS total_billed_amount,
    sum(total_paid_amount)::DECIMAL(28, 2) AS total_paid_amount,
    sum(total_pending_amount)::DECIMAL(28, 2) AS total_pending_amount
FROM hospital_revenue
GROUP BY ALL
