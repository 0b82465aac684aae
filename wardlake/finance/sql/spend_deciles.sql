WITH spends AS (
    SELECT sum(amount)::DECIMAL(28, 2) AS spend,
        ntile(10) OVER (ORDER BY sum(amount) DESC, patient_id)::INTEGER AS decile
    FROM silver_billing
    WHERE patient_id NOT IN ('Unknown', '')
    GROUP BY patient_id
)
SELECT decile, count(*) AS patients, min(spend) AS min_spend, max(spend) AS max_spend,
    sum(spend)::DECIMAL(28, 2) AS total_spend,
    (sum(sum(spend)) OVER (ORDER BY decile))::DOUBLE / nullif(sum(sum(spend)) OVER (), 0) AS cumulative_share
FROM spends
GROUP BY decile
