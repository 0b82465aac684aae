WITH costs AS (
    SELECT treatment_id, max(cost) AS cost FROM silver_treatments WHERE treatment_id NOT IN ('Unknown', '') GROUP BY ALL
), amounts AS (
    SELECT treatment_id, bill_id, max(amount) AS amount FROM silver_billing GROUP BY ALL
)
SELECT treatment_id, cost, count(bill_id) AS bills, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed_amount,
    (billed_amount - cost)::DECIMAL(28, 2) AS variance,
    CASE WHEN bills = 0 THEN 'unbilled' WHEN variance < 0 THEN 'underbilled' ELSE 'overbilled' END AS finding
FROM costs LEFT JOIN amounts USING (treatment_id)
WHERE cost > 0
GROUP BY treatment_id, cost
HAVING variance <> 0
