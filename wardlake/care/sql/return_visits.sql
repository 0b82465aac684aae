WITH visits AS (
    SELECT DISTINCT patient_id, appointment_date, visit_month, lower(reason_for_visit) AS reason FROM completed_visits
), followed AS (
    SELECT v.*, (
        SELECT min(later.appointment_date - v.appointment_date)
        FROM visits later
        WHERE later.patient_id = v.patient_id AND later.appointment_date - v.appointment_date BETWEEN 1 AND 30
    ) AS gap
    FROM visits v
)
SELECT reason, visit_month, count(*) AS visits, count(gap) AS returned, count(gap) / count(*) AS return_rate,
    avg(gap) AS mean_days
FROM followed
GROUP BY ALL
