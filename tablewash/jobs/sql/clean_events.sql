WITH typed_events AS (
    SELECT
        event_id, ts, user_id,
        lower(regexp_replace(event_type, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS word,
        CASE WHEN word NOT IN ('', 'nan', '?', 'invalid', 'n/a', 'null') THEN word END AS kind,
        CASE WHEN value BETWEEN 0 AND 300 THEN value END AS amount
    FROM events
),
commonest AS (SELECT kind FROM typed_events WHERE kind IS NOT NULL GROUP BY kind ORDER BY count(*) DESC, kind LIMIT 1),
filled_events AS (
    SELECT
        event_id, ts, user_id,
        coalesce(kind, (SELECT kind FROM commonest)) AS event_type,
        coalesce(amount, (SELECT median(amount) FROM typed_events)) AS value
    FROM typed_events
)
SELECT min(event_id) AS event_id, ts, user_id, event_type, value FROM filled_events GROUP BY ALL
