SELECT
    stage,
    column_name,
    position,
    CASE WHEN stage = 'loaded' OR role = 'category' THEN 'string' WHEN role = 'flag' THEN 'bigint' ELSE 'double' END
        AS dtype,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_null) AS n_non_null,
    count(*) FILTER (is_null) AS n_null
FROM (
    SELECT 'loaded' AS stage, column_name, loaded_value IS NULL AS is_null FROM cells
    UNION ALL SELECT 'typed', column_name, typed_number IS NULL AND label IS NULL FROM cells
    UNION ALL SELECT 'masked', column_name, is_missing FROM cells
    UNION ALL SELECT 'clean', column_name, number IS NULL AND label IS NULL FROM clean_cells
)
JOIN answer_columns USING (column_name)
GROUP BY ALL
