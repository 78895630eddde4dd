WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY column_name ORDER BY number)
            + (count(*) OVER (PARTITION BY column_name, number) - 1) / 2 AS mean_rank
    FROM clean_cells
    WHERE role = 'measure'
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.number + b.number) AS n,
    nullif(corr(a.number, b.number), 'nan') AS pearson,
    nullif(corr(a.mean_rank, b.mean_rank), 'nan') AS spearman
FROM ranked AS a JOIN ranked AS b ON a.row_id = b.row_id AND a.position < b.position
GROUP BY ALL
