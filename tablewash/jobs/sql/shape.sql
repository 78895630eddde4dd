SELECT count(*) AS n_rows, 18::BIGINT AS n_cols FROM survey_raw
