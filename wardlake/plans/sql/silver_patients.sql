SELECT
    coalesce(trim(COLUMNS(['patient_id', 'first_name', 'last_name', 'gender']), ' '), 'Unknown') AS "\0",
    day AS date_of_birth,
    registration_date,
    coalesce(
        trim(COLUMNS(['insurance_provider', 'insurance_number', 'contact_number', 'email', 'address']), ' '), 'Unknown'
    ) AS "\0"
FROM (SELECT DISTINCT * FROM patients)
LEFT JOIN text_dates ON text = date_of_birth
