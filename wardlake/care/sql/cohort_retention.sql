WITH members AS (
    SELECT patient_id, min(visit_month) AS cohort_month, count(*) OVER (PARTITION BY min(visit_month)) AS cohort_size
    FROM completed_visits
    GROUP BY patient_id
)
SELECT cohort_month, date_diff('month', cohort_month, visit_month)::INTEGER AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size, active_patients / cohort_size AS retention
FROM completed_visits JOIN members USING (patient_id)
GROUP BY cohort_month, months_since, cohort_size
