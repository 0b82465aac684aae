SELECT coalesce(bill_id, 'Unknown') AS bill_id,
    if(lower(trim(payment_status, ' ')) = 'paid', coalesce(amount, 0), 0) AS paid_amount,
    if(lower(trim(payment_status, ' ')) <> 'paid', coalesce(amount, 0), 0) AS pending_amount,
    CASE WHEN amount < 0 THEN 'refund' END AS note
FROM billing
