-- One row per raw cell, junk column included: as stored, loaded, stripped and lower-cased, and as a number.
SELECT
    row_id, site_id, answered_at, received_at, column_name, raw_value, loaded_value,
    lower(regexp_replace(loaded_value, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS word,
    CASE WHEN regexp_full_match(word, '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)') THEN
        coalesce(try_cast(word AS DOUBLE), if(word LIKE '-%', '-inf', 'inf')::DOUBLE) + 0
    END AS parsed
FROM (FROM survey_raw UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, site_id, answered_at, received_at)))
))
JOIN (SELECT row_id, column_name, loaded_value FROM loaded UNPIVOT INCLUDE NULLS (
    loaded_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, site_id, answered_at, received_at)))
)) USING (row_id, column_name)
