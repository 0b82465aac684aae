SELECT bill_date, payment_status, payment_method, count(DISTINCT bill_id) AS total_bills,
    sum(amount)::DECIMAL(28, 2) AS total_billed_amount,
    sum(if(lower(payment_status) = 'paid', amount, 0))::DECIMAL(28, 2) AS total_paid_amount,
    sum(if(lower(payment_status) <> 'paid', amount, 0))::DECIMAL(28, 2) AS total_pending_amount
FROM changed_billing
GROUP BY ALL
