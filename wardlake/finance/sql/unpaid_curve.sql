WITH bills AS (
    SELECT min(lower(coalesce(trim(payment_method, ' '), 'Unknown'))) FILTER (change_type = 'insert') AS method,
        min(changed_at::DATE) FILTER (change_type = 'insert') AS issued_on,
        min(changed_at::DATE) FILTER (change_type <> 'delete' AND lower(trim(payment_status, ' ')) = 'paid') AS paid_on,
        min(changed_at::DATE) FILTER (stays_deleted) AS deleted_on
    FROM (
        SELECT *, bool_and(change_type = 'delete') OVER (
            PARTITION BY trim(bill_id, ' ') ORDER BY changed_at DESC, change_id DESC
        ) AS stays_deleted
        FROM billing_changes
    )
    WHERE trim(bill_id, ' ') <> ''
    GROUP BY trim(bill_id, ' ')
), lifetimes AS (
    SELECT method, paid_on - issued_on AS paid_after,
        least(paid_on, deleted_on, (SELECT max(changed_at)::DATE FROM billing_changes)) - issued_on AS seen_for
    FROM bills
), steps AS (
    SELECT method, days, count(*) AS open_bills, count(*) FILTER (paid_after = days) AS paid_bills
    FROM (SELECT DISTINCT method, paid_after AS days FROM lifetimes WHERE paid_after = seen_for AND seen_for >= 0)
    JOIN lifetimes USING (method)
    WHERE seen_for >= days
    GROUP BY ALL
)
SELECT method AS payment_method, days::INTEGER AS days, open_bills, paid_bills,
    product(1 - paid_bills / open_bills) OVER (PARTITION BY method ORDER BY days) AS unpaid_share
FROM steps
