SELECT
    row_id,
    any_value(filled_number) FILTER (column_name = 'family_history_with_overweight')::BIGINT
        AS family_history_with_overweight,
    any_value(filled_number) FILTER (column_name = 'favc')::BIGINT AS favc,
    any_value(filled_number) FILTER (column_name = 'smoke')::BIGINT AS smoke,
    any_value(filled_number) FILTER (column_name = 'scc')::BIGINT AS scc,
    any_value(filled_label) FILTER (column_name = 'gender') AS gender,
    any_value(filled_label) FILTER (column_name = 'caec') AS caec,
    any_value(filled_label) FILTER (column_name = 'calc') AS calc,
    any_value(filled_label) FILTER (column_name = 'mtrans') AS mtrans,
    any_value(filled_label) FILTER (column_name = 'nobeyesdad') AS nobeyesdad,
    count(*) FILTER (is_filled) AS n_filled
FROM filled_cells
WHERE role <> 'measure'
GROUP BY row_id
