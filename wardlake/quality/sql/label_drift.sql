WITH labels(column_name, day, value) AS (
    SELECT 'status', appointment_date, status FROM silver_appointments
    UNION ALL SELECT 'reason_for_visit', appointment_date, reason_for_visit FROM silver_appointments
    UNION ALL SELECT 'treatment_type', treatment_date, treatment_type FROM silver_treatments
    UNION ALL SELECT 'payment_status', bill_date, payment_status FROM silver_billing
    UNION ALL SELECT 'payment_method', bill_date, payment_method FROM silver_billing
), mixes AS (
    SELECT column_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count, histogram(lower(value)) AS mix
    FROM labels WHERE day IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT now.column_name, now.month, now.row_count, earlier.row_count AS previous_rows, value,
        abs(coalesce(now.mix[value], 0) / now.row_count - coalesce(earlier.mix[value], 0) / earlier.row_count) AS change
    FROM mixes now
    JOIN mixes earlier ON earlier.column_name = now.column_name AND earlier.month + INTERVAL 1 MONTH = now.month,
        unnest(list_distinct(map_keys(now.mix) || map_keys(earlier.mix))) seen(value)
)
SELECT column_name, month, row_count, previous_rows, sum(change) / 2 AS distance,
    first(value ORDER BY change DESC, value) AS moved_most
FROM changes
GROUP BY ALL
