SELECT
    row_id,
    any_value(filled_number) FILTER (column_name = 'family_history_with_overweight')::BIGINT
        AS family_history_with_overweight,
    any_value(filled_number) FILTER (column_name = 'favc')::BIGINT AS favc,
    any_value(filled_number) FILTER (column_name = 'smoke')::BIGINT AS smoke,
    any_value(filled_number) FILTER (column_name = 'scc')::BIGINT AS scc
FROM filled_cells
GROUP BY row_id
