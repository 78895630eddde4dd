SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) - 1 AS position,
    raw_value AS value
FROM cells
GROUP BY column_name, raw_value
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) <= 20
