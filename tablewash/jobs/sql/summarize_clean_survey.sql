WITH described AS (SELECT * REPLACE (if(role = 'measure', number, NULL) AS number) FROM clean_cells)
SELECT
    column_name,
    role,
    count(number) + count(label) AS n,
    count(*) - n AS n_null,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max,
    if(role = 'measure', NULL, count(DISTINCT label)) AS n_unique,
    first(label ORDER BY n_equal DESC, label) AS top,
    nullif(max(n_equal), 0) AS freq
FROM (SELECT *, count(label) OVER (PARTITION BY column_name, label) AS n_equal FROM described)
GROUP BY column_name, role
