WITH described AS (
    SELECT patient_id, lower(gender) AS gender, 2024 - year(date_of_birth) AS age,
        CASE
            WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 39 THEN '18-39'
            WHEN age BETWEEN 40 AND 64 THEN '40-64' WHEN age BETWEEN 65 AND 110 THEN '65-110'
            ELSE 'unknown'
        END AS age_band,
        lower(insurance_provider) AS insurer
    FROM silver_patients
)
SELECT gender, age_band, insurer, count(DISTINCT patient_id) AS patients
FROM described
GROUP BY CUBE (gender, age_band, insurer)
HAVING count(*) > 0
