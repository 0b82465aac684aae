WITH to_patients AS (
    SELECT appointment_id FROM silver_appointments JOIN silver_patients USING (patient_id)
), to_doctors AS (
    SELECT appointment_id FROM silver_appointments JOIN silver_doctors USING (doctor_id)
), facts(measure, value, paths) AS (
    SELECT 'patient_billed', amount, (
        SELECT count(*) FROM silver_treatments t JOIN to_patients USING (appointment_id)
        WHERE t.treatment_id = b.treatment_id
    )
    FROM silver_billing b
    UNION ALL
    SELECT 'patient_cost', cost, (SELECT count(*) FROM to_patients p WHERE p.appointment_id = t.appointment_id)
    FROM silver_treatments t
    UNION ALL
    SELECT 'doctor_cost', cost, (SELECT count(*) FROM to_doctors d WHERE d.appointment_id = t.appointment_id)
    FROM silver_treatments t
)
SELECT measure,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS source_total,
    coalesce(sum(value) FILTER (paths = 0), 0)::DECIMAL(28, 2) AS unattributed,
    count(*) FILTER (paths = 0) AS unattributed_rows,
    coalesce(sum(value * (paths - 1)) FILTER (paths > 1), 0)::DECIMAL(28, 2) AS overcounted,
    coalesce(sum(value * paths), 0)::DECIMAL(28, 2) AS mart_total
FROM (VALUES ('patient_billed'), ('patient_cost'), ('doctor_cost')) measures(measure)
LEFT JOIN facts USING (measure)
GROUP BY measure
