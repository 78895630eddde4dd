SELECT
    row_id,
    CASE WHEN COLUMNS(* EXCLUDE (row_id)) NOT IN ('nan', '?', 'error', 'invalid', 'n/a', 'null') THEN
        COLUMNS(* EXCLUDE (row_id))
    END
FROM (SELECT * EXCLUDE (site_id, answered_at, received_at) FROM survey_raw)
