SELECT trim(COLUMNS(['patient_id', 'first_name', 'last_name', 'gender', 'date_of_birth']), ' ') AS "\0",
    registration_date,
    trim(COLUMNS(['insurance_provider', 'insurance_number', 'contact_number', 'email', 'address']), ' ') AS "\0"
FROM patients
