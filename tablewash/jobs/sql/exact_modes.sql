WITH counts AS (
    SELECT column_name, number, number::VARCHAR AS text, count(*) AS freq
    FROM lineitem UNPIVOT (number FOR column_name IN (l_orderkey, l_partkey, l_suppkey, l_linenumber))
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, text, count(*) AS freq
    FROM lineitem UNPIVOT (text FOR column_name IN (l_returnflag, l_linestatus))
    GROUP BY ALL
)
SELECT column_name, first(text ORDER BY number, text) AS mode, freq, count(*) AS n_tied
FROM counts
GROUP BY column_name, freq
QUALIFY freq = max(freq) OVER (PARTITION BY column_name)
