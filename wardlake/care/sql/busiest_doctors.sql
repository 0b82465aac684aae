SELECT department, visit_month, doctor_id, count(DISTINCT appointment_id) AS completed,
    (rank() OVER (PARTITION BY department, visit_month ORDER BY completed DESC))::INTEGER AS doctor_rank,
    completed / sum(completed) OVER (PARTITION BY department, visit_month) AS share
FROM completed_visits
WHERE doctor_id NOT IN ('Unknown', '')
GROUP BY department, visit_month, doctor_id
QUALIFY doctor_rank <= 3
