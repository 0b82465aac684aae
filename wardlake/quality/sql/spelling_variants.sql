WITH labels(column_name, spelling) AS (
    SELECT 'status', status FROM silver_appointments
    UNION ALL SELECT 'hospital_branch', hospital_branch FROM silver_doctors
    UNION ALL SELECT 'treatment_type', treatment_type FROM silver_treatments
    UNION ALL SELECT 'payment_status', payment_status FROM silver_billing
    UNION ALL SELECT 'payment_method', payment_method FROM silver_billing
), spellings AS (
    SELECT column_name, spelling, regexp_replace(lower(spelling), '[ \t\x{A0}.-]', '', 'g') AS label_key,
        count(*) AS row_count
    FROM labels
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, label_key ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, label_key) > 1
