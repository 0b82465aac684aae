SELECT patient_id, first_name || ' ' || last_name AS patient_name, gender, insurance_provider FROM silver_patients
