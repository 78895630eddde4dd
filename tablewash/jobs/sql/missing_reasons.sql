SELECT
    column_name,
    count(*) FILTER (reason = 'valid') AS n_valid,
    count(*) FILTER (reason = 'absent') AS n_absent,
    count(*) FILTER (reason = 'sentinel') AS n_sentinel,
    count(*) FILTER (reason = 'out_of_range') AS n_out_of_range,
    count(*) FILTER (reason = 'unreadable') AS n_unreadable
FROM cells
GROUP BY column_name
