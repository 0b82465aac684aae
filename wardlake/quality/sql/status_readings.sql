SELECT status, count(*) AS row_count, lower(trim(status, ' ')) AS read_as FROM appointments GROUP BY status
