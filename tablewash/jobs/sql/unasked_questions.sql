WITH counts AS (
    SELECT site_id, column_name, count(*) AS n_forms, count(*) FILTER (reason NOT IN ('absent', 'sentinel')) AS n_answered
    FROM cells GROUP BY ALL
),
rates AS (
    SELECT
        *,
        n_answered / n_forms AS own,
        (sum(n_answered) OVER sites - n_answered + 0.5) / (sum(n_forms) OVER sites - n_forms + 1) AS share_elsewhere
    FROM counts
    WINDOW sites AS (PARTITION BY column_name)
)
SELECT
    * EXCLUDE (own),
    exp(
        if(own = 0, 0, n_answered * ln(share_elsewhere / own))
        + if(own = 1, 0, (n_forms - n_answered) * ln((1 - share_elsewhere) / (1 - own)))
    ) AS chance
FROM rates
WHERE own <= 0.05 AND own < share_elsewhere AND chance < 1e-6
