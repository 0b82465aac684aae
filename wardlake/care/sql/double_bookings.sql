WITH compared AS (
    SELECT doctor_id, appointment_date, count(*) - 1 AS others, count(*) FILTER (b.opens <= a.opens) AS running
    FROM booked_slots a JOIN booked_slots b USING (doctor_id, appointment_date)
    WHERE a.opens < b.closes AND b.opens < a.closes
    GROUP BY doctor_id, appointment_date, a.appointment_id, a.opens, a.closes
)
SELECT doctor_id, appointment_date, count(*) AS slots, (sum(others) // 2)::BIGINT AS overlapping_pairs,
    max(running) AS peak_concurrent
FROM compared
GROUP BY doctor_id, appointment_date
HAVING overlapping_pairs > 0
