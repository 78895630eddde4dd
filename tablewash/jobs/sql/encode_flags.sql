SELECT row_id, family_history_with_overweight, favc, smoke, scc FROM masked
