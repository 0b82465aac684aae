WITH waits AS (
    SELECT DISTINCT appointment_id, department, visit_month, (appointment_date - booked_at::DATE)::INTEGER AS days
    FROM department_visits
    WHERE days >= 0 AND appointment_date NOT IN ('1900-01-01', '1970-01-01', '2099-12-31')
        AND booked_at::DATE NOT IN ('1900-01-01', '1970-01-01', '2099-12-31')
)
SELECT department, visit_month, count(*) AS bookings, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days
FROM waits
GROUP BY ALL
