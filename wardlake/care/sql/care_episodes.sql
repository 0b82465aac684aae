WITH visits AS (
    SELECT appointment_id, patient_id, appointment_date AS day
    FROM completed_visits
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY appointment_date, patient_id) = 1
), spaced AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap FROM visits
), numbered AS (
    SELECT *, (1 + count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY day))::INTEGER AS episode_no
    FROM spaced
)
SELECT patient_id, episode_no, min(day) AS start_date, max(day) AS end_date, count(DISTINCT appointment_id) AS visits,
    count(treatment_id) AS treatments, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_cost
FROM numbered
LEFT JOIN (SELECT appointment_id, treatment_id, max(cost) AS cost FROM silver_treatments GROUP BY ALL)
    USING (appointment_id)
GROUP BY patient_id, episode_no
