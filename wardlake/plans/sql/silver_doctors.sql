SELECT
    coalesce(
        trim(COLUMNS(['doctor_id', 'first_name', 'last_name', 'specialization', 'hospital_branch']), ' '), 'Unknown'
    ) AS "\0",
    coalesce(years_experience, 0) AS years_experience,
    coalesce(trim(email, ' '), 'Unknown') AS email
FROM (SELECT DISTINCT * FROM doctors)
