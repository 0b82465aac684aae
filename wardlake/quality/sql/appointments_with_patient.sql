SELECT * FROM appointments WHERE trim(patient_id, ' ') <> ''
