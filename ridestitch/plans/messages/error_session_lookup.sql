WITH salvaged AS (
    SELECT regexp_extract(input_data, '"ride_id"\s*:\s*"([^"]+)"', 1) AS ride_id, timestamp
    FROM stored_errors
)
SELECT ride_id, count(*) AS error_rows, session_id IS NOT NULL AS has_session,
       count_events, end_status,
       count(*) FILTER (timestamp BETWEEN begin_timestamp AND end_timestamp) AS errors_inside
FROM salvaged
LEFT JOIN stored_sessions ON session_id = ride_id
WHERE ride_id <> ''
GROUP BY ALL
