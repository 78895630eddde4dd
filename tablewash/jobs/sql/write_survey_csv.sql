SELECT * EXCLUDE (site_id, answered_at, received_at) FROM survey_raw
