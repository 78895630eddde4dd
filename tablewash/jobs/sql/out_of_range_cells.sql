SELECT
    row_id, column_name, site_id, raw_value,
    if(parsed < low, 'below', 'above') AS side,
    if(parsed < low, low, high) AS bound
FROM cells
WHERE reason = 'out_of_range'
