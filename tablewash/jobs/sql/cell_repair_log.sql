SELECT row_id, column_name, raw_value, reason, fill_number, if(role = 'category', fill_label, NULL) AS fill_text
FROM cells JOIN fills USING (column_name)
WHERE is_missing
