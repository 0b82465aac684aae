WITH priced AS (
    SELECT DISTINCT treatment_id, lower(treatment_type) AS treatment_type, cost FROM silver_treatments WHERE cost > 0
), quartiles AS (
    SELECT treatment_type, list(cost ORDER BY cost)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(cost ORDER BY cost)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM priced
    GROUP BY treatment_type
)
SELECT *,
    CASE
        WHEN cost > q3 + 3 * (q3 - q1)::DECIMAL(28, 2) THEN 'high'
        WHEN cost < q1 - 3 * (q3 - q1)::DECIMAL(28, 2) THEN 'low'
    END AS direction
FROM priced JOIN quartiles USING (treatment_type)
WHERE direction IS NOT NULL
