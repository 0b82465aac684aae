-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to one-byte stand-ins.
WITH people AS (
    SELECT DISTINCT patient_id, date_of_birth, lower(first_name || ' ' || last_name) AS name
    FROM silver_patients
    WHERE date_of_birth > DATE '1900-01-01' AND NOT list_has_any([patient_id, first_name, last_name], ['Unknown', ''])
), pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.name AS name_a, b.name AS name_b,
        array_to_string(list_sort(list_distinct(regexp_extract_all(a.name || b.name, '(?s).'))), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS stand_ins
    FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.patient_id < b.patient_id
)
SELECT patient_id_a, patient_id_b,
    min(levenshtein(translate(name_a, alphabet, stand_ins), translate(name_b, alphabet, stand_ins)))::INTEGER
        AS distance
FROM pairs
GROUP BY patient_id_a, patient_id_b
HAVING distance <= 2
