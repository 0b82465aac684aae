-- The insurer of each patient from each moment at which the feed has a change.
SELECT trim(patient_id, ' ') AS patient_id, changed_at,
    arg_max(coalesce(trim(insurance_provider, ' '), 'Unknown'), change_id) AS insurance_provider
FROM coverage_changes
WHERE trim(patient_id, ' ') <> ''
GROUP BY 1, 2
