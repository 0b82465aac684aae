WITH newest AS (
    SELECT patient_id, arg_max(insurance_provider, changed_at) AS covering_insurer, max(changed_at) AS changed_at
    FROM coverage_moments GROUP BY patient_id
)
SELECT patient_id, min(insurance_provider) AS registered_insurer, covering_insurer, changed_at
FROM silver_patients JOIN newest USING (patient_id)
WHERE covering_insurer NOT IN ('', 'Unknown')
GROUP BY ALL
HAVING bool_and(lower(insurance_provider) <> lower(covering_insurer))
