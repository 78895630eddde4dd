SELECT
    row_id,
    site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY md5(row_id::VARCHAR), row_id) AS place,
    count(*) OVER (PARTITION BY site_id) AS site_forms,
    age, height, weight, fcvc, ncp, ch2o, faf, tue,
    family_history_with_overweight, favc, smoke, scc, gender, caec, calc, mtrans, nobeyesdad
FROM survey_raw
QUALIFY place <= 20
