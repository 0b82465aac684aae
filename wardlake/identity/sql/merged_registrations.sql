WITH placeholders AS (
    SELECT field, lower(value) AS value
    FROM (
        SELECT patient_id, unnest([1, 2, 3]) AS field, unnest([insurance_number, contact_number, email]) AS value
        FROM silver_patients
    ) held
    GROUP BY 1, 2
    HAVING count(DISTINCT patient_id) > 20 OR bool_or(
        regexp_matches(held.value, '(?i)^(\+\d{1,3})?[ ().-]*0[0 ().-]*$|^(none|no-?e?mail|no-?reply|unknown|n/?a)@')
    )
), cleared AS (
    SELECT * REPLACE (
        if(lower(insurance_number) IN (SELECT value FROM placeholders WHERE field = 1), '', insurance_number)
            AS insurance_number,
        if(lower(contact_number) IN (SELECT value FROM placeholders WHERE field = 2), '', contact_number)
            AS contact_number,
        if(lower(email) IN (SELECT value FROM placeholders WHERE field = 3), '', email) AS email
    )
    FROM silver_patients
), usable AS (
    SELECT master_id, cluster_size,
        if(registration_date NOT IN ('1970-01-01', '2099-12-31', '1900-01-01'), registration_date, NULL) AS registered,
        nullif(nullif(COLUMNS(['first_name', 'last_name', 'gender']), ''), 'Unknown') AS "\0",
        if(date_of_birth > '1900-01-01', date_of_birth, NULL) AS date_of_birth,
        nullif(nullif(COLUMNS('^(insurance_.*|contact_number|email|address)$'), ''), 'Unknown') AS "\0"
    FROM cleared JOIN master_index USING (patient_id)
)
SELECT master_id, cluster_size AS registrations, min(registered) AS first_registered,
    any_value(
        COLUMNS(* EXCLUDE (master_id, cluster_size, registered))
        ORDER BY registered DESC NULLS LAST, COLUMNS(* EXCLUDE (master_id, cluster_size, registered)) DESC
    ) AS "\0"
FROM usable
GROUP BY master_id, cluster_size
