WITH layout AS (SELECT position, column_name FROM answer_columns UNION ALL SELECT 17, 'mixed_type_col'),
counts AS (
    SELECT
        column_name, count(*) AS n_rows, count(loaded_value) AS n_non_null,
        list(loaded_value ORDER BY row_id)[:5] AS first_cells
    FROM raw_cells GROUP BY column_name
),
first_values AS (
    SELECT column_name, list(loaded_value ORDER BY first_seen)[:20] AS samples
    FROM (SELECT column_name, loaded_value, min(row_id) AS first_seen FROM raw_cells GROUP BY ALL)
    GROUP BY column_name
)
SELECT column_name, position, 'string' AS dtype, n_rows, 18::BIGINT AS n_cols, n_non_null, first_cells, samples
FROM layout JOIN counts USING (column_name) JOIN first_values USING (column_name)
