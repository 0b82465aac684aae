WITH judged AS (
    SELECT table_name, cell[1] AS record_id,
        CASE
            WHEN row_number() OVER (PARTITION BY table_name, cell) > 1 THEN 'duplicate'
            WHEN table_name = 'appointments' AND coalesce(trim(cell[2], ' '), '') = '' THEN 'missing_patient_id'
        END AS reason
    FROM raw_rows
)
SELECT *, count(*) AS rejected_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL
