SELECT bill_id, bill_date, amount FROM silver_billing ORDER BY amount DESC, bill_id, bill_date NULLS FIRST LIMIT 7
