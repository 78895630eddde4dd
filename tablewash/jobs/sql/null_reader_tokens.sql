SELECT * EXCLUDE (site_id, answered_at, received_at, mixed_type_col) FROM loaded
