SELECT
    row_id,
    any_value(number) FILTER (column_name = 'age') AS age,
    any_value(number) FILTER (column_name = 'height') AS height,
    any_value(number) FILTER (column_name = 'weight') AS weight,
    any_value(number) FILTER (column_name = 'fcvc') AS fcvc,
    any_value(number) FILTER (column_name = 'ncp') AS ncp,
    any_value(number) FILTER (column_name = 'ch2o') AS ch2o,
    any_value(number) FILTER (column_name = 'faf') AS faf,
    any_value(number) FILTER (column_name = 'tue') AS tue,
    any_value(number) FILTER (column_name = 'family_history_with_overweight')::BIGINT
        AS family_history_with_overweight,
    any_value(number) FILTER (column_name = 'favc')::BIGINT AS favc,
    any_value(number) FILTER (column_name = 'smoke')::BIGINT AS smoke,
    any_value(number) FILTER (column_name = 'scc')::BIGINT AS scc,
    any_value(label) FILTER (column_name = 'gender') AS gender,
    any_value(label) FILTER (column_name = 'caec') AS caec,
    any_value(label) FILTER (column_name = 'calc') AS calc,
    any_value(label) FILTER (column_name = 'mtrans') AS mtrans,
    any_value(label) FILTER (column_name = 'nobeyesdad') AS nobeyesdad
FROM clean_cells
GROUP BY row_id
