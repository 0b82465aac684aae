SELECT appointment_id, sum(cost)::DECIMAL(28, 2) AS total_treatment_cost FROM silver_treatments GROUP BY ALL
