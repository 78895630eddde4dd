WITH true_numbers AS (
    SELECT row_id, column_name, truth
    FROM survey_target UNPIVOT (truth FOR column_name IN (age, height, weight, fcvc, ncp, ch2o, faf, tue))
    WHERE isfinite(truth)
),
true_words AS (
    SELECT
        row_id, column_name,
        lower(regexp_replace(text, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS truth
    FROM survey_target UNPIVOT (
        text FOR column_name IN (
            family_history_with_overweight, favc, smoke, scc, gender, caec, calc, mtrans, nobeyesdad
        )
    )
    WHERE truth NOT IN ('nan', '?', 'error', 'invalid', 'n/a', 'null') AND text NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    )
),
errors AS (
    SELECT column_name, is_missing, abs(filled_number - truth) AS error
    FROM filled_cells JOIN true_numbers USING (row_id, column_name)
    UNION ALL
    SELECT
        column_name,
        is_missing,
        (filled_label <> if(role = 'flag', CASE truth WHEN 'yes' THEN '1' WHEN 'no' THEN '0' END, truth))::DOUBLE
    FROM filled_cells JOIN true_words USING (row_id, column_name)
),
origins AS (SELECT column_name, unnest([false, true]) AS is_missing FROM answer_columns)
SELECT column_name, if(is_missing, 'filled', 'kept') AS origin, count(error) AS n, avg(error) AS error
FROM origins LEFT JOIN errors USING (column_name, is_missing)
GROUP BY ALL
