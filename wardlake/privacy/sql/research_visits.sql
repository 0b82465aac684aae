WITH visits AS (
    SELECT * FROM silver_appointments
    WHERE appointment_date NOT IN ('1970-01-01', '2099-12-31') AND patient_id <> 'Unknown'
), traits AS (
    SELECT patient_id, (year(min(date_of_birth)) // 10 * 10)::INTEGER AS birth_decade, min(lower(gender)) AS gender,
        min(lower(insurance_provider)) AS own_insurer
    FROM silver_patients
    WHERE patient_id IN (SELECT patient_id FROM visits)
    GROUP BY patient_id
), blurred AS (
    SELECT *, if(count(*) OVER (PARTITION BY birth_decade, gender, own_insurer) < 5, '*', own_insurer) AS insurer
    FROM traits
), released AS (
    SELECT * FROM blurred QUALIFY count(*) OVER (PARTITION BY birth_decade, gender, insurer) >= 5
)
SELECT sha256('study-1:' || patient_id) AS patient_key, birth_decade, gender, insurer,
    (appointment_date - min(appointment_date) OVER (PARTITION BY patient_id))::INTEGER AS visit_day,
    lower(status) AS status, lower(reason_for_visit) AS reason_for_visit
FROM visits JOIN released USING (patient_id)
