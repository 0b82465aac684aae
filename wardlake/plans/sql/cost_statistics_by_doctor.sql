SELECT doctor_id, avg(cost) AS average_treatment_cost, min(cost) AS minimum_treatment_cost,
    max(cost) AS maximum_treatment_cost, sum(cost)::DECIMAL(28, 2) AS total_treatment_cost
FROM silver_treatments
GROUP BY ALL
