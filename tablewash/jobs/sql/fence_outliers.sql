WITH classed AS (
    SELECT row_id, column_name, number AS value, class
    FROM cells JOIN (SELECT row_id, label AS class FROM cells WHERE column_name = 'nobeyesdad') USING (row_id)
    WHERE role = 'measure'
),
fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER peers AS p25, quantile_cont(value, 0.75) OVER peers AS p75
    FROM classed
    WINDOW peers AS (PARTITION BY class, column_name)
)
SELECT row_id, column_name, value, if(value < p25, 'below', 'above') AS side, p25, p75
FROM fenced
WHERE value < p25 - 1.5 * (p75 - p25) - 1e-9 OR value > p75 + 1.5 * (p75 - p25) + 1e-9
