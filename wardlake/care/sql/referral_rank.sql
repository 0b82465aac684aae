WITH RECURSIVE usable AS (
    SELECT * FROM silver_appointments WHERE appointment_id NOT IN ('Unknown', '') AND doctor_id NOT IN ('Unknown', '')
), edges AS (
    SELECT earlier.doctor_id AS source, later.doctor_id AS target, count(DISTINCT later.appointment_id) AS weight
    FROM usable later JOIN usable earlier ON later.follow_up_of = earlier.appointment_id
    WHERE earlier.doctor_id <> later.doctor_id
    GROUP BY ALL
), nodes AS (
    SELECT doctor_id, sum(weight_in)::BIGINT AS referrals_in, sum(weight_out)::BIGINT AS referrals_out,
        count(*) OVER () AS n
    FROM (
        SELECT target, weight, 0 FROM edges UNION ALL SELECT source, 0, weight FROM edges
    ) ends(doctor_id, weight_in, weight_out)
    GROUP BY doctor_id
), scores(iteration, doctor_id, referrals_in, referrals_out, score) AS (
    SELECT 0, doctor_id, referrals_in, referrals_out, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, doctor_id, nodes.referrals_in, nodes.referrals_out,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(nodes.referrals_out = 0, score, 0)) OVER () / n)
    FROM scores
    JOIN nodes USING (doctor_id)
    LEFT JOIN (
        SELECT target, sum(score * weight / referrals_out) AS received
        FROM edges JOIN scores ON doctor_id = source
        GROUP BY target
    ) ON target = doctor_id
    WHERE iteration < 20
)
SELECT doctor_id, referrals_in, referrals_out, score FROM scores WHERE iteration = 20
