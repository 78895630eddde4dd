SELECT
    row_id,
    first(row_id) OVER copies AS kept_row_id,
    count(*) OVER (PARTITION BY as_filled) AS group_size,
    CASE
        WHEN as_loaded IS NOT DISTINCT FROM first(as_loaded) OVER copies THEN 'loaded'
        WHEN as_typed IS NOT DISTINCT FROM first(as_typed) OVER copies THEN 'typed'
        WHEN as_masked IS NOT DISTINCT FROM first(as_masked) OVER copies THEN 'masked'
        ELSE 'filled'
    END AS equal_from
FROM form_stages
WINDOW copies AS (PARTITION BY as_filled ORDER BY row_id)
QUALIFY row_id > kept_row_id
