WITH staged AS (
    SELECT 'loaded' AS stage, column_name, row_id, NULL::DOUBLE AS value_number, loaded_value AS value_text FROM cells
    UNION ALL SELECT 'typed', column_name, row_id, typed_number, if(role = 'category', label, NULL) FROM cells
    UNION ALL SELECT 'masked', column_name, row_id, number, NULL FROM cells WHERE role = 'measure'
)
SELECT
    stage,
    column_name,
    row_number() OVER (PARTITION BY stage, column_name ORDER BY min(row_id)) - 1 AS position,
    min(row_id) AS first_seen,
    value_number,
    value_text
FROM staged
GROUP BY stage, column_name, value_number, value_text
QUALIFY position < 20
