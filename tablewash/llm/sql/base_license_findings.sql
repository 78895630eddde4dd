WITH split AS MATERIALIZED (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
places AS (
    SELECT
        doc_id,
        unnest(range(len(words))) AS place,
        unnest([
            CASE
                WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
                WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
            END
            FOR i IN range(1, len(words) + 1)
        ]) AS label
    FROM split
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY ALL
