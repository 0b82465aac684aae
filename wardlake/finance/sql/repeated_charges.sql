WITH bills AS (
    SELECT bill_id, treatment_id, amount, bill_date
    FROM silver_billing
    WHERE bill_date IS NOT NULL AND amount > 0
        AND bill_id NOT IN ('Unknown', '') AND treatment_id NOT IN ('Unknown', '')
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY bill_date, treatment_id, amount) = 1
)
SELECT *, lag(bill_id) OVER charge AS earlier_bill_id, (bill_date - lag(bill_date) OVER charge)::INTEGER AS days_apart
FROM bills
WINDOW charge AS (PARTITION BY treatment_id, amount ORDER BY bill_date, bill_id)
QUALIFY days_apart <= 7
