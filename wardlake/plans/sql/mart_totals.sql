SELECT gold_table, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'gold_patient_summary', count(*), sum(total_appointments) FROM patient_summary
    UNION ALL SELECT 'gold_doctor_performance', count(*), sum(total_appointments) FROM doctor_performance
    UNION ALL SELECT 'gold_appointment_dashboard', count(*), sum(total_appointments) FROM appointment_dashboard
    UNION ALL SELECT 'gold_treatment_analysis', count(*), sum(total_treatments) FROM treatment_analysis
    UNION ALL SELECT 'gold_hospital_revenue', count(*), sum(total_bills) FROM hospital_revenue
) marts(gold_table, row_count, total)
