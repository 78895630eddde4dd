-- Each form's answers at every stage, as lists that compare like the rows.
SELECT
    row_id,
    list(loaded_value ORDER BY position) AS as_loaded,
    list((typed_number, label) ORDER BY position) AS as_typed,
    list((number, label) ORDER BY position) AS as_masked,
    list((filled_number, filled_label) ORDER BY position) AS as_filled
FROM filled_cells
GROUP BY row_id
