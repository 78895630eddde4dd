SELECT
    coalesce(answered_at, received_at)::DATE AS answer_day,
    site_id,
    count(*) AS n_forms,
    count(*) FILTER (received_at > answered_at + INTERVAL 24 HOUR) AS n_late,
    sum(missing)::BIGINT AS n_missing,
    sum(out_of_range)::BIGINT AS n_out_of_range
FROM form_defects
GROUP BY ALL
