SELECT
    coalesce(trim(COLUMNS(['bill_id', 'patient_id', 'appointment_id', 'treatment_id']), ' '), 'Unknown') AS "\0",
    bill_date,
    coalesce(amount, 0) AS amount,
    coalesce(trim(COLUMNS(['payment_method', 'payment_status']), ' '), 'Unknown') AS "\0"
FROM (SELECT DISTINCT * FROM billing)
