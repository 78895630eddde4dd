SELECT
    column_name,
    coalesce(position + 1, 0) AS position,
    CASE WHEN role IS NULL THEN 'bigint' WHEN role = 'measure' THEN 'double' ELSE 'string' END AS dtype,
    n_rows,
    n_rows - n_null AS n_non_null,
    n_null
FROM interview_gaps LEFT JOIN answer_columns USING (column_name)
