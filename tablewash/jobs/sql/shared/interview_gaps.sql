-- The null and NaN cells in each column of the second interviews.
FROM (
    SELECT
        count(*) AS n_rows,
        count(*) - count(row_id) AS row_id,
        sum(coalesce(isnan(COLUMNS('^(age|height|weight|fcvc|ncp|ch2o|faf|tue)$')), true)::INT)::BIGINT AS "\0",
        count(*) - count(COLUMNS('^(family_history_with_overweight|favc|smoke|scc)$')) AS "\0",
        count(*) - count(COLUMNS('^(gender|caec|calc|mtrans|nobeyesdad)$')) AS "\0"
    FROM survey_target
) UNPIVOT (n_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
