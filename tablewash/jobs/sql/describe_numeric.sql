WITH amounts AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS number
    FROM lineitem UNPIVOT INCLUDE NULLS (value FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))
)
SELECT
    column_name,
    count(number) AS n,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max
FROM amounts
GROUP BY column_name
