SELECT column_name, median(value) FILTER (NOT isnan(value)) AS median
FROM survey_target UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, height, weight, fcvc, ncp, ch2o, faf, tue))
GROUP BY column_name
