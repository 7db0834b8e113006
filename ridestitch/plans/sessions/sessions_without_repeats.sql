-- uses: events_by_default as session_input, numbered_by_pause as numbered, session_records
SELECT session_id, window_id, count_events,
       count(DISTINCT message_id)::INT AS distinct_messages,
       count(DISTINCT (
           ts, point_idx, latitude, longitude, timestamp,
           meter_reading, meter_increment, ride_status, passenger_count
       ))::INT AS distinct_events
FROM numbered
JOIN session_records ON session_id = ride_id AND span.number = session_number
GROUP BY ALL
