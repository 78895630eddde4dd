-- The raw forms with their reader tokens null.
SELECT
    row_id, site_id, answered_at, received_at,
    CASE WHEN COLUMNS(* EXCLUDE (row_id, site_id, answered_at, received_at)) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(* EXCLUDE (row_id, site_id, answered_at, received_at)) END
FROM survey_raw
