WITH RECURSIVE held AS (
    SELECT DISTINCT trim(patient_id, ' ') AS id, field, lower(trim(value, ' ')) AS value
    FROM (SELECT patient_id, unnest([1, 2, 3]) AS field, unnest([email, contact_number, insurance_number]) AS value
          FROM patients)
    WHERE id <> ''
), identifying AS (
    SELECT * FROM held WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY field, value) <= 20
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM identifying a JOIN identifying b USING (field, value)
), reachable(id, other) AS (
    SELECT DISTINCT id, id FROM held
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id AS patient_id, min(other) AS master_id, count(*) AS cluster_size FROM reachable GROUP BY id
