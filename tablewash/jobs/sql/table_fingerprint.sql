WITH forms AS (
    SELECT string_agg(coalesce(strlen(raw_value) || ':' || raw_value, 'N'), '' ORDER BY position NULLS LAST) AS text
    FROM raw_cells LEFT JOIN answer_columns USING (column_name)
    GROUP BY row_id
)
SELECT count(*) AS n_rows, coalesce(sum(('0x' || md5(text)[:15])::BIGINT), 0)::VARCHAR AS fingerprint FROM forms
