WITH deliveries AS (
    SELECT *, date_sub('hour', changed_at, arrived_at) AS hours
    FROM (
        SELECT 'billing_changes' AS feed, change_id, changed_at, arrived_at FROM billing_changes
        UNION ALL SELECT 'coverage_changes', change_id, changed_at, arrived_at FROM coverage_changes
    )
)
SELECT feed, date_trunc('month', arrived_at)::DATE AS arrival_month, count(DISTINCT change_id) AS changes,
    count(*) - count(DISTINCT change_id) AS redeliveries,
    count(DISTINCT change_id) FILTER (hours >= 1) AS an_hour_late,
    count(DISTINCT change_id) FILTER (hours >= 24) AS a_day_late,
    count(DISTINCT change_id) FILTER (hours >= 168) AS a_week_late,
    max(hours) AS longest_delay_hours
FROM deliveries
GROUP BY ALL
