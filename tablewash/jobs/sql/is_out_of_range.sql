SELECT
    row_id,
    coalesce(NOT isnan(age) AND age NOT BETWEEN 5 AND 120, false) AS age,
    coalesce(NOT isnan(height) AND height NOT BETWEEN 1.3 AND 2.2, false) AS height,
    coalesce(NOT isnan(weight) AND weight NOT BETWEEN 30 AND 200, false) AS weight,
    coalesce(NOT isnan(fcvc) AND fcvc NOT BETWEEN 1 AND 3, false) AS fcvc,
    coalesce(NOT isnan(ncp) AND ncp NOT BETWEEN 1 AND 3, false) AS ncp,
    coalesce(NOT isnan(ch2o) AND ch2o NOT BETWEEN 1 AND 3, false) AS ch2o,
    coalesce(NOT isnan(faf) AND faf NOT BETWEEN 0 AND 5, false) AS faf,
    coalesce(NOT isnan(tue) AND tue NOT BETWEEN 0 AND 3, false) AS tue
FROM survey_target
