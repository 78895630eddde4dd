SELECT * FROM survey_raw ORDER BY row_id LIMIT 5
