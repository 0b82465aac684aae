SELECT doctor_id, first_name || ' ' || last_name AS doctor_name, specialization, hospital_branch AS department
FROM silver_doctors
