SELECT DISTINCT * EXCLUDE (row_id) FROM masked
