WITH payments AS (
    SELECT coalesce(amount, 0) AS amount, arrived_at > changed_at + INTERVAL 24 HOURS AS is_late,
        time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM billing_changes)
    WHERE change_type <> 'delete' AND lower(trim(payment_status, ' ')) = 'paid'
)
SELECT window_start,
    count(*) FILTER (NOT is_late) AS payments, sum(if(is_late, 0, amount))::DECIMAL(28, 2) AS paid_amount,
    count(*) FILTER (is_late) AS late_payments, sum(if(is_late, amount, 0))::DECIMAL(28, 2) AS late_amount
FROM payments
GROUP BY window_start
