-- uses: ride_sessions, sessions_with_lateness
WITH live AS (
    SELECT DISTINCT ON (session_id) * FROM sessions_with_lateness
    ORDER BY count_events DESC, trigger_info = 'LATE' DESC, end_timestamp DESC, window_id DESC
),
batch AS (
    SELECT DISTINCT ON (session_id) * FROM ride_sessions
    ORDER BY count_events DESC, end_timestamp DESC, window_id DESC
)
SELECT b.session_id AS ride_id,
       CASE
           WHEN l.session_id IS NULL THEN 'missing'
           WHEN l.begin_status <> b.begin_status OR l.end_status <> b.end_status THEN 'status'
           WHEN l.begin_timestamp <> b.begin_timestamp OR l.end_timestamp <> b.end_timestamp
               OR l.window_id <> b.window_id THEN 'times'
           WHEN l.count_events <> b.count_events THEN 'count'
       END AS verdict,
       l.count_events AS live_events, b.count_events AS batch_events,
       l.window_id AS live_window_id, b.window_id AS batch_window_id
FROM batch b
LEFT JOIN live l ON l.session_id = b.session_id
WHERE verdict IS NOT NULL
