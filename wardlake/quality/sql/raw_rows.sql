-- Every row of the five raw tables, as a list of text cells.
SELECT 'patients' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cell FROM patients
UNION ALL SELECT 'doctors', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM doctors
UNION ALL SELECT 'appointments', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM appointments
UNION ALL SELECT 'treatments', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM treatments
UNION ALL SELECT 'billing', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM billing
