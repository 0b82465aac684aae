WITH earlier AS (
    SELECT bill_id, list(b ORDER BY b) AS content, count(*) AS row_count, sum(amount) AS total
    FROM silver_billing b
    GROUP BY bill_id
), later AS (
    SELECT bill_id, list(b ORDER BY b) AS content, count(*) AS row_count, sum(amount) AS total
    FROM changed_billing b
    GROUP BY bill_id
)
SELECT bill_id,
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'changed' END
        AS difference,
    coalesce(earlier.row_count, 0) AS old_rows, coalesce(later.row_count, 0) AS new_rows,
    (coalesce(later.total, 0) - coalesce(earlier.total, 0))::DECIMAL(28, 2) AS amount_delta
FROM earlier FULL JOIN later USING (bill_id)
WHERE earlier.content IS DISTINCT FROM later.content
