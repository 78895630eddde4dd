SELECT
    nobeyesdad,
    column_name,
    count(number) AS n,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max
FROM clean_cells
JOIN (SELECT row_id, label AS nobeyesdad FROM clean_cells WHERE column_name = 'nobeyesdad') USING (row_id)
WHERE role = 'measure'
GROUP BY nobeyesdad, column_name
