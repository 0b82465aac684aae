SELECT table_name, bronze_rows AS landing_record_count, bronze_rows AS bronze_record_count,
    silver_rows AS silver_record_count, row_count AS gold_record_count, duplicates_removed AS duplicate_record_count,
    bronze_rows - silver_rows AS rejected_record_count, null_cells AS null_record_count,
    silver_rows AS valid_record_count,
    coalesce(100 * silver_rows / nullif(bronze_rows, 0), 0) AS data_quality_percentage
FROM (
    VALUES ('patients', 'gold_patient_summary'), ('doctors', 'gold_doctor_performance'),
        ('appointments', 'gold_appointment_dashboard'), ('treatments', 'gold_treatment_analysis'),
        ('billing', 'gold_hospital_revenue')
) pairs(table_name, gold_table)
JOIN cleansing_account USING (table_name)
JOIN null_cell_count USING (table_name)
JOIN mart_totals USING (gold_table)
