SELECT date_of_birth, count(*) AS row_count, day AS read_as
FROM patients LEFT JOIN text_dates ON text = date_of_birth
GROUP BY ALL
