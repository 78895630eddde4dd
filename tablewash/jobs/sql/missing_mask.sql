SELECT *, list_sum([*COLUMNS(* EXCLUDE (row_id))]::INTEGER[])::BIGINT AS n_missing
FROM (
    SELECT
        row_id,
        coalesce(isnan(COLUMNS('^(age|height|weight|fcvc|ncp|ch2o|faf|tue)$')), true) AS "\0",
        COLUMNS('^(family_history_with_overweight|favc|smoke|scc)$') IS NULL AS "\0",
        COLUMNS('^(gender|caec|calc|mtrans|nobeyesdad)$') IS NULL AS "\0"
    FROM survey_target
)
