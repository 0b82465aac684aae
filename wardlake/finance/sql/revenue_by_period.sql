SELECT
    CASE grouping(bill_year, bill_month, payment_method)
        WHEN 0 THEN 'method' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    bill_year, bill_month, payment_method, count(DISTINCT bill_id) AS total_bills,
    sum(amount)::DECIMAL(28, 2) AS billed_amount,
    sum(if(paid, amount, 0))::DECIMAL(28, 2) AS paid_amount,
    sum(if(paid, 0, amount))::DECIMAL(28, 2) AS pending_amount
FROM (
    SELECT year(bill_date)::INTEGER AS bill_year, month(bill_date)::INTEGER AS bill_month,
        lower(payment_method) AS payment_method, bill_id, amount, lower(payment_status) = 'paid' AS paid
    FROM silver_billing
    WHERE bill_date IS NOT NULL
)
GROUP BY ROLLUP (bill_year, bill_month, payment_method)
HAVING count(*) > 0
