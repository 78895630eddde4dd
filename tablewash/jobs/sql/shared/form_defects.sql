-- Each form's lost cells, and how many of them held an impossible number.
SELECT
    row_id, site_id, answered_at, received_at,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range
FROM cells
GROUP BY ALL
