SELECT
    column_name,
    count(*) FILTER (NOT is_missing) AS n,
    count(*) FILTER (is_missing) AS n_null,
    avg(measure) AS mean,
    stddev_samp(measure) AS std,
    min(measure) AS min,
    max(measure) AS max,
    first(label ORDER BY n_equal DESC, label) AS top,
    nullif(max(n_equal), 0) AS freq
FROM (
    SELECT
        column_name, label, is_missing,
        if(role = 'measure', number, NULL) AS measure,
        count(label) OVER (PARTITION BY column_name, label) AS n_equal
    FROM cells
)
GROUP BY column_name
