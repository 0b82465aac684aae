SELECT coalesce(trim(bill_id, ' '), '') = '' AS lacks_id,
    coalesce('' IN (trim(patient_id, ' '), trim(appointment_id, ' '), trim(treatment_id, ' ')), true)
        AS lacks_reference,
    amount > 0 AS is_charge,
    lower(trim(payment_status, ' ')) = 'paid' AS is_paid,
    amount > 0 AND lower(trim(payment_status, ' ')) <> 'paid' AS is_open,
    count(*) AS row_count
FROM billing
GROUP BY ALL
