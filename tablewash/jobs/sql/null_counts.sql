SELECT column_name, n_null FROM interview_gaps
