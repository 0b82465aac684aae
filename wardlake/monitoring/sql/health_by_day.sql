SELECT run_timestamp::DATE AS run_date, if(bool_or(pipeline_status <> 'SUCCESS'), 'FAILED', 'HEALTHY') AS status
FROM audit_log
GROUP BY run_date
