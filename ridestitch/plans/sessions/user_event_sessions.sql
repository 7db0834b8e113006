WITH paused AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR AS starts
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS session_number
    FROM paused
)
SELECT user_id, min(ts) AS begin_ts, max(ts) AS end_ts, count(*)::INT AS count_events,
       list(event_type ORDER BY ts, event_id, event_type NULLS FIRST)[1] AS begin_status,
       list(event_type ORDER BY ts, event_id, event_type NULLS FIRST)[-1] AS end_status
FROM numbered
GROUP BY user_id, session_number
