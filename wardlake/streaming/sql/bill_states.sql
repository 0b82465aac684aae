WITH changes AS (
    SELECT DISTINCT change_id, changed_at, trim(bill_id, ' ') AS bill_id, change_type = 'delete' AS is_deleted,
        coalesce(amount, 0) AS amount, coalesce(trim(payment_status, ' '), 'Unknown') AS status
    FROM billing_changes
    WHERE trim(bill_id, ' ') <> ''
)
SELECT bill_id, change_id AS last_change_id, changed_at AS last_changed_at, is_deleted,
    if(is_deleted, NULL, amount) AS amount, if(is_deleted, NULL, status) AS payment_status,
    count(*) OVER bill AS changes,
    min(changed_at) FILTER (NOT is_deleted AND lower(status) = 'paid') OVER bill AS first_paid_at
FROM changes
WINDOW bill AS (PARTITION BY bill_id)
QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY changed_at DESC, change_id DESC) = 1
