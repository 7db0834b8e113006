-- uses: batch_sessions
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY session_id
               ORDER BY count_events DESC, end_timestamp DESC, window_id DESC
           ) = 1 AS kept,
           epoch_us(span.first_ts)
               - lag(epoch_us(span.last_ts)) OVER (PARTITION BY session_id ORDER BY span.number)
               AS pause_us
    FROM batch_sessions
)
SELECT session_id AS ride_id, count(*) AS sessions,
       max(window_id) FILTER (kept) AS kept_window_id,
       (max(count_events) FILTER (kept))::BIGINT AS kept_events,
       (sum(count_events) FILTER (NOT kept))::BIGINT AS lost_events,
       max(pause_us) // 1000 AS longest_pause_ms,
       bool_or(kept AND end_status <> 'dropoff') AND bool_or(end_status = 'dropoff') AS dropoff_lost
FROM ranked
GROUP BY session_id
HAVING count(*) > 1
