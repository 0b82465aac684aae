SELECT * FROM department_visits WHERE lower(status) = 'completed'
