SELECT
    CASE grouping(district, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'district' ELSE 'all' END AS level,
    district,
    site_id,
    count(*) AS n_forms,
    count(*) FILTER (missing = 0) AS n_complete,
    coalesce(sum(missing), 0)::BIGINT AS n_missing,
    coalesce(sum(out_of_range), 0)::BIGINT AS n_out_of_range,
    avg(missing) / 17 AS missing_share
FROM (
    SELECT site_id, coalesce(district, 'unknown') AS district, missing, out_of_range
    FROM form_defects LEFT JOIN survey_sites USING (site_id)
)
GROUP BY ROLLUP (district, site_id)
