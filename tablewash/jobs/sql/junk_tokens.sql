SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word) AS place,
    word AS token,
    count(*) AS n,
    word IN ('nan', '?', 'error', 'invalid', 'n/a', 'null') AS is_sentinel
FROM cells
WHERE role <> 'category' AND loaded_value IS NOT NULL AND typed_number IS NULL
GROUP BY column_name, word
QUALIFY place <= 20
