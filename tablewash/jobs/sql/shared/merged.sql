-- The raw forms after each one's winning revision.
WITH winners AS (
    FROM survey_revisions
    WHERE row_id IS NOT NULL AND revised_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT
    row_id, revision_id, site_id,
    age, height, weight, fcvc, ncp, ch2o, faf, tue,
    family_history_with_overweight, favc, smoke, scc, gender, caec, calc, mtrans, nobeyesdad
FROM (
    FROM survey_raw ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    FROM winners WHERE change_kind = 'upsert'
)
