WITH observed AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.label AS x, b.label AS y, count(*) AS seen
    FROM clean_cells AS a JOIN clean_cells AS b ON a.row_id = b.row_id AND a.position < b.position
    WHERE a.label IS NOT NULL AND b.label IS NOT NULL
    GROUP BY ALL
),
combinations AS (
    SELECT column_a, column_b, x, y, n, n_x * n_y / n AS expected
    FROM (SELECT column_a, column_b, x, sum(seen) AS n_x FROM observed GROUP BY ALL)
    JOIN (SELECT column_a, column_b, y, sum(seen) AS n_y FROM observed GROUP BY ALL) USING (column_a, column_b)
    JOIN (SELECT column_a, column_b, sum(seen)::BIGINT AS n FROM observed GROUP BY ALL) USING (column_a, column_b)
),
tests AS (
    SELECT
        column_a, column_b, n, count(DISTINCT x) AS r, count(DISTINCT y) AS c,
        sum((coalesce(seen, 0) - expected) ^ 2 / expected) AS statistic
    FROM combinations LEFT JOIN observed USING (column_a, column_b, x, y)
    GROUP BY ALL
)
SELECT
    column_a,
    column_b,
    n,
    nullif((r - 1) * (c - 1), 0) AS dof,
    if(dof > 0, statistic, NULL) AS chi_square,
    sqrt(chi_square / (n * (least(r, c) - 1))) AS cramers_v
FROM tests
