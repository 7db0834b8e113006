-- uses: events_by_default as session_input, numbered_by_pause as numbered, session_records
SELECT s.* EXCLUDE (trigger_info, span),
       min(received_at::DATE) AS first_load, max(received_at::DATE) AS last_load,
       count(DISTINCT received_at::DATE)::INT AS loads
FROM numbered
JOIN session_records s ON session_id = ride_id AND span.number = session_number
GROUP BY ALL
