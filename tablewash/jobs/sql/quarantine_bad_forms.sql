WITH gaps AS (SELECT row_id, count(*) FILTER (is_missing) AS n_missing FROM cells GROUP BY row_id),
usable AS (FROM cells JOIN gaps USING (row_id) WHERE n_missing < 9),
own_fills AS (
    SELECT
        column_name,
        CASE role WHEN 'measure' THEN median(number) ELSE first(number ORDER BY n_equal DESC, label) END AS fill_number,
        first(label ORDER BY n_equal DESC, label) AS fill_label
    FROM (SELECT *, count(label) OVER (PARTITION BY column_name, label) AS n_equal FROM usable)
    GROUP BY column_name, role
),
forms AS (
    SELECT row_id, list((coalesce(number, fill_number), coalesce(label, fill_label)) ORDER BY position) AS answers
    FROM usable JOIN own_fills USING (column_name)
    GROUP BY row_id
)
SELECT
    row_id,
    n_missing,
    CASE
        WHEN n_missing >= 9 THEN 'quarantined'
        WHEN row_id IN (SELECT min(row_id) FROM forms GROUP BY answers) THEN 'kept'
        ELSE 'duplicate'
    END AS outcome
FROM gaps
