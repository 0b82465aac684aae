SELECT department, period, count(DISTINCT patient_id) AS patients
FROM (
    SELECT *, unnest([strftime(visit_month, '%Y-%m'), strftime(visit_month, '%Y'), 'all']) AS period
    FROM department_visits
)
GROUP BY ALL
