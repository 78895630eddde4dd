SELECT pattern, n_missing, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share, min(row_id) AS first_seen
FROM (
    SELECT
        row_id,
        string_agg(if(is_missing, '1', '0'), '' ORDER BY position) AS pattern,
        count(*) FILTER (is_missing) AS n_missing
    FROM cells
    GROUP BY row_id
)
GROUP BY pattern, n_missing
