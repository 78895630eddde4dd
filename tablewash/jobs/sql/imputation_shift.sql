SELECT stage, column_name, count(number) AS n, avg(number) AS mean, stddev_samp(number) AS std, median(number) AS median
FROM (
    SELECT 'masked' AS stage, column_name, role, number FROM cells
    UNION ALL SELECT 'filled', column_name, role, filled_number FROM filled_cells
    UNION ALL SELECT 'clean', column_name, role, number FROM clean_cells
)
WHERE role = 'measure'
GROUP BY ALL
