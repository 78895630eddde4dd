SELECT row_id, gender, caec, calc, mtrans, nobeyesdad FROM masked
