SELECT
    column_name,
    if(role = 'measure', 'median', 'mode') AS strategy,
    fill_number,
    if(role = 'category', fill_label, NULL) AS fill_text,
    count(*) FILTER (is_missing) AS n_missing
FROM cells JOIN fills USING (column_name)
GROUP BY ALL
