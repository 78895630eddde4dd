SELECT row_id, coalesce(COLUMNS('^(gender|caec|calc|mtrans|nobeyesdad)$'), 'unanswered') AS "\0" FROM masked
