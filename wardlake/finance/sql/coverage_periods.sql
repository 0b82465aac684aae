WITH openings AS (
    SELECT * FROM coverage_moments
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY changed_at)
    QUALIFY insurance_provider IS DISTINCT FROM lag(insurance_provider) OVER timeline
)
SELECT patient_id, (row_number() OVER periods)::INTEGER AS version, insurance_provider, changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW periods AS (PARTITION BY patient_id ORDER BY changed_at)
