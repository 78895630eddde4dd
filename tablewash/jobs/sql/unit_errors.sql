WITH moved AS (
    SELECT
        *,
        reason = 'out_of_range'
            AND if(power < 0, parsed / 10 ** -power, parsed * 10 ** power) BETWEEN low AND high AS is_rescued
    FROM (SELECT *, unnest([-1, -2, -3, 1, 2, 3]) AS power FROM cells WHERE role = 'measure')
    WHERE site_id IS NOT NULL AND answered_at IS NOT NULL
),
rescues AS (
    SELECT
        site_id,
        date_trunc('month', answered_at)::DATE AS month_start,
        column_name,
        count(parsed) AS n_numbers,
        power,
        10 ** power AS factor,
        count(*) FILTER (is_rescued) AS n_rescued,
        count(DISTINCT parsed) FILTER (is_rescued) AS n_distinct
    FROM moved
    GROUP BY ALL
)
FROM rescues
WHERE n_distinct >= 5 AND 5 * n_rescued >= n_numbers
QUALIFY row_number() OVER (PARTITION BY site_id, month_start, column_name ORDER BY power > 0, abs(power)) = 1
