-- Each answer's median or most frequent value.
SELECT
    column_name,
    CASE role WHEN 'measure' THEN median(number) ELSE first(number ORDER BY n_equal DESC, label) END AS fill_number,
    first(label ORDER BY n_equal DESC, label) AS fill_label
FROM (SELECT *, count(label) OVER (PARTITION BY column_name, label) AS n_equal FROM cells)
GROUP BY column_name, role
