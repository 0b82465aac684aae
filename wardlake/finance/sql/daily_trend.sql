WITH days AS (
    SELECT lower(payment_method) AS method, bill_date AS day, sum(amount) AS billed
    FROM silver_billing
    WHERE bill_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.method AS payment_method, d.day AS bill_date, d.billed::DECIMAL(28, 2) AS billed_amount,
    (sum(e.billed) FILTER (d.day - e.day < 7))::DECIMAL(28, 2) AS trailing_7_days,
    (sum(e.billed) FILTER (d.day - e.day < 30))::DECIMAL(28, 2) AS trailing_30_days,
    (sum(e.billed) FILTER (year(d.day) = year(e.day)))::DECIMAL(28, 2) AS year_to_date,
    (sum(e.billed) FILTER (d.day - e.day = 364))::DECIMAL(28, 2) AS prior_year_amount
FROM days d JOIN days e ON e.method = d.method AND d.day - e.day BETWEEN 0 AND 366
GROUP BY d.method, d.day, d.billed
