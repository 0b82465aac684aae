WITH stored(table_name, silver_rows, null_dates) AS (
    SELECT 'patients', count(*), 2 * count(*) - count(date_of_birth) - count(registration_date) FROM silver_patients
    UNION ALL SELECT 'doctors', count(*), 0 FROM silver_doctors
    UNION ALL SELECT 'appointments', count(*), count(*) - count(appointment_date) FROM silver_appointments
    UNION ALL SELECT 'treatments', count(*), count(*) - count(treatment_date) FROM silver_treatments
    UNION ALL SELECT 'billing', count(*), count(*) - count(bill_date) FROM silver_billing
)
SELECT table_name, row_count AS bronze_rows, duplicate_count AS duplicates_removed,
    row_count - duplicate_count - silver_rows AS missing_key_rejected, silver_rows, null_dates
FROM table_profile JOIN stored USING (table_name)
