SELECT
    column_name,
    sum(n_equal)::BIGINT AS n,
    count(loaded_value) AS n_unique,
    first(loaded_value ORDER BY n_equal DESC, loaded_value) AS top,
    nullif(max(n_equal), 0) AS freq
FROM (SELECT column_name, loaded_value, count(loaded_value) AS n_equal FROM raw_cells GROUP BY ALL)
WHERE column_name NOT IN (SELECT column_name FROM answer_columns WHERE role = 'measure')
GROUP BY column_name
