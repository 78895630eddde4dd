-- The filled cells of the first form with each combination of answers.
SELECT row_id, position, column_name, role, filled_number AS number, filled_label AS label
FROM filled_cells
WHERE row_id IN (SELECT min(row_id) FROM form_stages GROUP BY as_filled)
