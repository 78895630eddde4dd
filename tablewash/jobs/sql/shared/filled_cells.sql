-- The answer cells with their gaps filled.
SELECT
    cells.*,
    coalesce(number, fill_number) AS filled_number,
    coalesce(label, fill_label) AS filled_label,
    is_missing AND (fill_number IS NOT NULL OR fill_label IS NOT NULL) AS is_filled
FROM cells
JOIN fills USING (column_name)
