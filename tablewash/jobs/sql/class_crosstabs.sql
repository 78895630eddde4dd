WITH counts AS (
    SELECT answer.column_name, answer.label AS value, class.label AS nobeyesdad, count(*) AS n
    FROM clean_cells AS answer JOIN clean_cells AS class USING (row_id)
    WHERE class.column_name = 'nobeyesdad' AND answer.column_name <> 'nobeyesdad'
        AND answer.label IS NOT NULL AND class.label IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    n / sum(n) OVER (PARTITION BY column_name, value) AS share,
    share * sum(n) OVER (PARTITION BY column_name) / sum(n) OVER (PARTITION BY column_name, nobeyesdad) AS lift
FROM counts
