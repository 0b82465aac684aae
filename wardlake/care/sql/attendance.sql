WITH months AS (
    SELECT department, visit_month, count(DISTINCT appointment_id) AS booked,
        count(DISTINCT appointment_id) FILTER (lower(status) = 'completed') AS completed,
        count(DISTINCT appointment_id) FILTER (lower(status) = 'cancelled') AS cancelled,
        count(DISTINCT appointment_id) FILTER (lower(status) = 'no-show') AS no_shows,
        no_shows / nullif(completed + no_shows, 0) AS no_show_rate
    FROM department_visits
    GROUP BY department, visit_month
)
SELECT this.*, previous.no_show_rate AS previous_rate
FROM months this
LEFT JOIN months previous
    ON previous.department = this.department AND previous.visit_month = this.visit_month - INTERVAL 1 MONTH
