SELECT t.* REPLACE (day AS treatment_date) FROM treatments t LEFT JOIN text_dates ON text = treatment_date
