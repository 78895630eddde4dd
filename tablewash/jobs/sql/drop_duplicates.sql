SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS n_copies FROM masked GROUP BY ALL
