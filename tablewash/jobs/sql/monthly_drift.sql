WITH dated AS (
    SELECT *, date_trunc('month', answered_at)::DATE AS month_start FROM cells WHERE answered_at IS NOT NULL
),
months AS (
    SELECT month_start, column_name, role, count(*) FILTER (NOT is_missing) AS n, avg(is_missing::INT) AS missing_share
    FROM dated GROUP BY ALL
),
monthly AS (
    SELECT month_start, column_name, (number, label) AS value, count(*) AS own
    FROM dated WHERE NOT is_missing GROUP BY ALL
),
overall AS (
    SELECT column_name, value, sum(own) / sum(sum(own)) OVER (PARTITION BY column_name) AS share
    FROM monthly GROUP BY column_name, value
),
gaps AS (
    SELECT month_start, column_name, value, coalesce(own, 0) / nullif(n, 0) - share AS gap
    FROM months JOIN overall USING (column_name) LEFT JOIN monthly USING (month_start, column_name, value)
),
running AS (SELECT *, sum(gap) OVER (PARTITION BY month_start, column_name ORDER BY value) AS gap_so_far FROM gaps)
SELECT
    month_start, column_name, n, missing_share,
    if(role = 'measure', max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM months LEFT JOIN running USING (month_start, column_name)
GROUP BY month_start, column_name, role, n, missing_share
