SELECT
    row_id,
    any_value(filled_number) FILTER (column_name = 'age') AS age,
    any_value(filled_number) FILTER (column_name = 'height') AS height,
    any_value(filled_number) FILTER (column_name = 'weight') AS weight,
    any_value(filled_number) FILTER (column_name = 'fcvc') AS fcvc,
    any_value(filled_number) FILTER (column_name = 'ncp') AS ncp,
    any_value(filled_number) FILTER (column_name = 'ch2o') AS ch2o,
    any_value(filled_number) FILTER (column_name = 'faf') AS faf,
    any_value(filled_number) FILTER (column_name = 'tue') AS tue,
    count(*) FILTER (is_filled) AS n_filled
FROM filled_cells
WHERE role = 'measure'
GROUP BY row_id
