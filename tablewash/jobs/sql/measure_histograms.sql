WITH binned AS (
    SELECT column_name, least(floor(20 * (number - low) / (high - low) + 1e-9), 19) AS bin, is_clean
    FROM (
        SELECT column_name, number, false AS is_clean FROM cells
        UNION ALL SELECT column_name, number, true FROM clean_cells
    )
    JOIN answer_columns USING (column_name)
    WHERE role = 'measure' AND number IS NOT NULL
)
SELECT
    column_name,
    bins.bin,
    low + (high - low) * bins.bin / 20 AS bin_low,
    low + (high - low) * (bins.bin + 1) / 20 AS bin_high,
    count(*) FILTER (NOT is_clean) AS n_masked,
    count(*) FILTER (is_clean) AS n_clean
FROM (SELECT *, unnest(range(20)) AS bin FROM answer_columns WHERE role = 'measure') AS bins
LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
