SELECT trim(a.appointment_id, ' ') AS appointment_id, appointment_date, min(bill_date) AS first_bill_date,
    (first_bill_date - appointment_date)::INTEGER AS delay_days
FROM appointments a
LEFT JOIN billing b ON trim(b.appointment_id, ' ') = trim(a.appointment_id, ' ') AND bill_date >= appointment_date
WHERE lower(trim(status, ' ')) = 'completed' AND appointment_date IS NOT NULL AND trim(a.appointment_id, ' ') <> ''
GROUP BY 1, 2
HAVING delay_days IS NULL OR delay_days > 14
