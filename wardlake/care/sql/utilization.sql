-- The minutes that both slots and shifts cover are those of each, less those that either covers.
WITH spans AS (
    SELECT kind, doctor_id, date_trunc('month', day)::DATE AS visit_month,
        (day - DATE '1970-01-01') * 1440 + first_minute AS opens, (day - DATE '1970-01-01') * 1440 + stop AS closes
    FROM (
        SELECT 'slot', doctor_id, appointment_date, opens, closes FROM booked_slots
        UNION ALL SELECT 'shift', trim(doctor_id, ' '), shift_date, start_minute, end_minute FROM doctor_shifts
    ) entered(kind, doctor_id, day, first_minute, stop)
    WHERE doctor_id NOT IN ('', 'Unknown') AND stop > first_minute
        AND day NOT IN ('1900-01-01', '1970-01-01', '2099-12-31')
), fresh AS (
    SELECT *, greatest(0, closes - greatest(opens, max(closes) OVER (
        PARTITION BY kind, doctor_id, visit_month ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS minutes
    FROM (SELECT * FROM spans UNION ALL SELECT * REPLACE ('either' AS kind) FROM spans)
)
SELECT doctor_id, visit_month, sum(if(kind = 'shift', minutes, 0))::BIGINT AS rostered_minutes,
    sum(if(kind = 'slot', closes - opens, 0))::BIGINT AS booked_minutes,
    sum(if(kind = 'either', -minutes, minutes))::BIGINT AS busy_minutes,
    sum(if(kind = 'slot', minutes, 0))::BIGINT - busy_minutes AS unrostered_minutes,
    busy_minutes / nullif(rostered_minutes, 0) AS utilization
FROM fresh
GROUP BY doctor_id, visit_month
