WITH RECURSIVE visits AS (
    SELECT DISTINCT appointment_id FROM silver_appointments WHERE appointment_id NOT IN ('Unknown', '')
), parents AS (
    SELECT appointment_id, min(follow_up_of) FILTER (follow_up_of IN (SELECT appointment_id FROM visits)) AS parent
    FROM silver_appointments JOIN visits USING (appointment_id)
    GROUP BY appointment_id
), reached(appointment_id, root_id, depth) AS (
    SELECT appointment_id, appointment_id, 0 FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT child.appointment_id, root_id, depth + 1
    FROM parents child JOIN reached ON child.parent = reached.appointment_id
)
SELECT appointment_id, root_id, depth, root_id IS NULL AS in_loop FROM visits LEFT JOIN reached USING (appointment_id)
