WITH pinned AS (
    FROM claims
    WHERE committed_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY committed_at DESC, pointer_id DESC, entry_no DESC) = 1
)
SELECT path, pointer_id, min(file_id) AS file_id, min(strlen(csv_text)) AS size
FROM pinned LEFT JOIN survey_files ON claimed_md5 = md5(csv_text)
GROUP BY ALL
