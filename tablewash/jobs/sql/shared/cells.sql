-- One row per answer cell. Masked measures and flags are in "number"; masked flags and categories in "label".
SELECT
    *,
    CASE role WHEN 'measure' THEN parsed WHEN 'flag' THEN CASE word WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END END
        AS typed_number,
    CASE WHEN role = 'flag' OR typed_number BETWEEN low AND high THEN typed_number END AS number,
    CASE
        WHEN role = 'flag' THEN CASE word WHEN 'yes' THEN '1' WHEN 'no' THEN '0' END
        WHEN role = 'category' AND word NOT IN ('nan', '?', 'error', 'invalid', 'n/a', 'null') THEN word
    END AS label,
    number IS NULL AND label IS NULL AS is_missing,
    CASE
        WHEN NOT is_missing THEN 'valid'
        WHEN loaded_value IS NULL THEN 'absent'
        WHEN word IN ('nan', '?', 'error', 'invalid', 'n/a', 'null') THEN 'sentinel'
        WHEN typed_number IS NOT NULL THEN 'out_of_range'
        ELSE 'unreadable'
    END AS reason
FROM raw_cells
JOIN answer_columns USING (column_name)
