SELECT
    row_id,
    age, height, weight, fcvc, ncp, ch2o, faf, tue,
    family_history_with_overweight, favc, smoke, scc, gender, caec, calc, mtrans, nobeyesdad,
    row_id > min(row_id) OVER copies AS is_duplicate
FROM survey_raw
WINDOW copies AS (PARTITION BY
    age, height, weight, fcvc, ncp, ch2o, faf, tue,
    family_history_with_overweight, favc, smoke, scc, gender, caec, calc, mtrans, nobeyesdad
)
