SELECT column_name, loaded_value AS value, min(row_id) AS first_seen, count(*) AS n FROM cells GROUP BY ALL
