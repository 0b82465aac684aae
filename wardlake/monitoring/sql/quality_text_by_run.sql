WITH sums AS (
    SELECT run_id, sum(valid_record_count) AS valid, nullif(sum(landing_record_count), 0) AS landed
    FROM audit_log
    GROUP BY run_id
)
SELECT run_id, valid::VARCHAR AS valid_records,
    (sign(valid * landed) * ((20000 * abs(valid) + abs(landed)) // (2 * abs(landed)))::DECIMAL(30, 0) * 0.01)::VARCHAR
        AS dq_pct
FROM sums
