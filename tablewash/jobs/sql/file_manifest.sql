SELECT
    file_id,
    file_path AS path,
    strlen(csv_text) AS size,
    md5(csv_text) AS md5,
    'md5' AS hash,
    min(file_id) OVER (PARTITION BY csv_text) AS first_file_id
FROM survey_files
