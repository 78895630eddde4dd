PIVOT (SELECT row_id, column_name, parsed FROM raw_cells)
ON column_name IN (age, height, weight, fcvc, ncp, ch2o, faf, tue)
USING any_value(parsed)
