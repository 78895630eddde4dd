WITH words AS (
    SELECT
        column_name,
        CASE split_part(column_name, '_', 1) WHEN 'amount' THEN 'measure' WHEN 'eats' THEN 'flag' ELSE 'category' END
            AS role,
        CASE WHEN text NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
            'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN lower(regexp_replace(text, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')) END
            AS word,
        if(regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?'), try_cast(word AS DOUBLE), NULL) AS parsed
    FROM survey_wide UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
described AS (
    SELECT
        column_name,
        role,
        CASE WHEN role = 'measure' AND parsed BETWEEN 0 AND 50 THEN parsed END AS number,
        CASE
            WHEN role = 'flag' THEN CASE word WHEN 'yes' THEN '1' WHEN 'no' THEN '0' END
            WHEN role = 'category' AND word NOT IN ('nan', '?', 'error', 'invalid', 'n/a', 'null') THEN word
        END AS label
    FROM words
)
SELECT
    column_name,
    role,
    count(number) + count(label) AS n,
    count(*) - n AS n_null,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max,
    if(role = 'measure', NULL, count(DISTINCT label)) AS n_unique,
    first(label ORDER BY n_equal DESC, label) AS top,
    nullif(max(n_equal), 0) AS freq
FROM (SELECT *, count(label) OVER (PARTITION BY column_name, label) AS n_equal FROM described)
GROUP BY column_name, role
