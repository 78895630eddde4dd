SELECT count(*) - count(DISTINCT (
    age, height, weight, fcvc, ncp, ch2o, faf, tue,
    family_history_with_overweight, favc, smoke, scc, gender, caec, calc, mtrans, nobeyesdad
)) AS n_duplicates
FROM survey_raw
