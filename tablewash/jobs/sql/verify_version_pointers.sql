WITH current_files AS (
    SELECT file_path AS path, file_id, csv_text
    FROM survey_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1
),
current_claims AS (
    FROM claims
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY committed_at DESC, pointer_id DESC, entry_no DESC) = 1
)
SELECT
    path,
    file_id,
    pointer_id,
    CASE
        WHEN pointer_id IS NULL THEN 'untracked'
        WHEN file_id IS NULL THEN 'missing'
        WHEN claimed_md5 IS NULL THEN 'unverifiable'
        WHEN claimed_md5 <> md5(csv_text) OR claimed_size <> strlen(csv_text) THEN 'changed'
        ELSE 'ok'
    END AS status
FROM current_files FULL JOIN current_claims USING (path)
