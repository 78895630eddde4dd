SELECT
    column_name,
    count(label) AS n,
    count(DISTINCT label) AS n_unique,
    first(label ORDER BY n_equal DESC, label) AS top,
    nullif(max(n_equal), 0) AS freq
FROM (SELECT *, count(label) OVER (PARTITION BY column_name, label) AS n_equal FROM cells WHERE role = 'flag')
GROUP BY column_name
