-- Silver billing after all changes.
WITH winners AS (
    SELECT change_type,
        coalesce(trim(COLUMNS(['bill_id', 'patient_id', 'appointment_id', 'treatment_id']), ' '), 'Unknown') AS "\0",
        bill_date,
        coalesce(amount, 0) AS amount,
        coalesce(trim(COLUMNS(['payment_method', 'payment_status']), ' '), 'Unknown') AS "\0"
    FROM billing_changes c
    WHERE trim(c.bill_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(c.bill_id, ' ') ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM silver_billing WHERE bill_id NOT IN (SELECT bill_id FROM winners)
UNION ALL
SELECT * EXCLUDE (change_type) FROM winners WHERE change_type <> 'delete'
