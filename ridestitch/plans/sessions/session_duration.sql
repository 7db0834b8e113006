-- uses: messages_by_default as session_input, numbered_by_pause as numbered, session_records
SELECT session_id, window_id, count_events,
       (epoch_us(end_timestamp) - epoch_us(begin_timestamp)) / 1e6 AS duration_seconds,
       begin_status = 'pickup' AND end_status = 'dropoff' AS is_complete
FROM session_records
