WITH events(event, table_name, record_id, parent_id, day) AS (
    SELECT 'registration', 'patients', patient_id, NULL, registration_date FROM silver_patients
    UNION ALL SELECT 'visit', 'appointments', appointment_id, patient_id, appointment_date FROM silver_appointments
    UNION ALL SELECT 'treatment', 'treatments', treatment_id, appointment_id, treatment_date FROM silver_treatments
    UNION ALL SELECT 'treatment at the latest', 'treatments', coalesce(trim(treatment_id, ' '), 'Unknown'),
        trim(appointment_id, ' '),
        CASE len(split(text, '-')) WHEN 1 THEN make_date(year(day), 12, 31) WHEN 2 THEN last_day(day) ELSE day END
    FROM treatments JOIN text_dates ON text = treatment_date
    WHERE day NOT IN ('1900-01-01', '1970-01-01')
    UNION ALL SELECT 'bill', 'billing', bill_id, treatment_id, bill_date FROM silver_billing
), placeholders(day) AS (
    VALUES (DATE '1900-01-01'), (DATE '1970-01-01'), (DATE '2099-12-31')
), earliest(first_event, parent_id, due) AS (
    SELECT event, record_id, min(day) FROM events WHERE day NOT IN (FROM placeholders) GROUP BY ALL
), compared(finding, table_name, record_id, day, due) AS (
    SELECT 'registered_before_birth', 'patients', patient_id, registration_date, date_of_birth FROM silver_patients
    UNION ALL
    SELECT 'visit_before_booking', 'appointments', appointment_id, appointment_date, booked_at::DATE
    FROM silver_appointments
    UNION ALL
    SELECT finding, table_name, record_id, day, due
    FROM (
        VALUES ('visit_before_registration', 'registration', 'visit'),
            ('treated_before_visit', 'visit', 'treatment at the latest'),
            ('billed_before_treatment', 'treatment', 'bill')
    ) rules(finding, first_event, event)
    JOIN events USING (event)
    JOIN earliest USING (first_event, parent_id)
    WHERE parent_id NOT IN ('', 'Unknown')
)
SELECT finding, table_name, record_id, max(due - day)::INTEGER AS days_early
FROM compared
WHERE day < due AND day NOT IN (FROM placeholders) AND due NOT IN (FROM placeholders)
GROUP BY ALL
