WITH bills AS (
    SELECT t.appointment_id, lower(payment_status) = 'paid' AS settled
    FROM silver_treatments t JOIN silver_billing USING (treatment_id)
), stages AS (
    SELECT date_trunc('month', min(appointment_date))::DATE AS visit_month,
        bool_or(lower(status) = 'completed') AS is_completed,
        appointment_id IN (SELECT appointment_id FROM silver_treatments) AS is_treated,
        appointment_id IN (SELECT appointment_id FROM bills) AS is_billed,
        appointment_id NOT IN (SELECT appointment_id FROM bills WHERE NOT settled) AS is_paid
    FROM silver_appointments
    GROUP BY appointment_id
)
SELECT visit_month, count(*) AS booked, count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_completed AND is_treated) AS treated,
    count(*) FILTER (is_completed AND is_billed) AS billed,
    count(*) FILTER (is_completed AND is_billed AND is_paid) AS paid
FROM stages
GROUP BY visit_month
