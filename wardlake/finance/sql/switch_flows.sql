WITH named AS (
    SELECT trim(patient_id, ' ') AS patient_id, changed_at,
        arg_max(trim(c.insurance_provider, ' '), change_id) AS insurance_provider
    FROM coverage_changes c
    WHERE trim(c.patient_id, ' ') <> '' AND trim(c.insurance_provider, ' ') NOT IN ('', 'Unknown')
    GROUP BY 1, 2
), openings AS (
    SELECT patient_id, changed_at, lower(insurance_provider) AS to_insurer,
        lag(lower(insurance_provider)) OVER (PARTITION BY patient_id ORDER BY changed_at) AS from_insurer
    FROM named
    QUALIFY to_insurer IS DISTINCT FROM from_insurer
), timed AS (
    SELECT *, changed_at::DATE - lag(changed_at::DATE) OVER (PARTITION BY patient_id ORDER BY changed_at) AS days
    FROM openings
)
SELECT year(changed_at)::INTEGER AS switch_year, from_insurer, to_insurer, count(*) AS switches,
    avg(days) AS mean_days_covered
FROM timed
WHERE from_insurer IS NOT NULL
GROUP BY ALL
