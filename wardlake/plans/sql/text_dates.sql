-- Every text date in the raw tables that can be read, with the day that it stands for.
WITH written AS (
    SELECT date_of_birth AS text FROM patients
    UNION
    SELECT treatment_date FROM treatments
), split AS (
    SELECT text, regexp_extract(
        text, '(?s)^[\s\v]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?[\s\v]*$', ['y', 'm', 'd']
    ) AS part
    FROM written
)
SELECT text, try_cast(
    part.y || '-' || coalesce(nullif(part.m, ''), '1') || '-' || coalesce(nullif(part.d, ''), '1') AS DATE
) AS day
FROM split
WHERE part.y NOT IN ('', '0000') AND day IS NOT NULL
