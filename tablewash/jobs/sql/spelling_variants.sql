SELECT
    column_name,
    label AS value,
    sum(n_equal)::BIGINT AS n,
    count(*) AS n_spellings,
    first(raw_value ORDER BY n_equal DESC, raw_value) AS top_spelling
FROM (SELECT column_name, role, label, raw_value, count(*) AS n_equal FROM cells GROUP BY ALL)
WHERE role = 'category' AND label IS NOT NULL
GROUP BY column_name, label
