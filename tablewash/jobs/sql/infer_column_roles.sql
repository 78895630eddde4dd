SELECT
    column_name,
    count(*) FILTER (word NOT IN ('nan', '?', 'error', 'invalid', 'n/a', 'null')) AS n_present,
    count(parsed) AS n_number,
    count(*) FILTER (word IN ('yes', 'no')) AS n_yes_no,
    CASE
        WHEN n_present = 0 THEN 'empty'
        WHEN n_number >= 0.9 * n_present THEN 'measure'
        WHEN n_yes_no >= 0.9 * n_present THEN 'flag'
        WHEN n_number >= 0.1 * n_present THEN 'mixed'
        ELSE 'category'
    END AS role
FROM raw_cells
GROUP BY column_name
