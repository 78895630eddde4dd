WITH sizes AS (
    SELECT
        count(*) AS rows_before,
        count(DISTINCT (as_loaded, mixed_type_col)) AS with_junk,
        count(DISTINCT as_loaded) AS loaded,
        count(DISTINCT as_typed) AS typed,
        count(DISTINCT as_masked) AS masked,
        count(DISTINCT as_filled) AS filled
    FROM form_stages JOIN loaded USING (row_id)
)
SELECT
    stage,
    if(stage = 'with_junk', 18, 17)::BIGINT AS n_cols,
    rows_before,
    rows_before - rows_after AS n_duplicates,
    rows_after
FROM sizes UNPIVOT (rows_after FOR stage IN (with_junk, loaded, typed, masked, filled))
