-- uses: events_by_gap as session_input, numbered_by_pause as numbered, session_records
SELECT span.gap AS gap_seconds,
       count(*) AS sessions,
       count(*) FILTER (begin_status = 'pickup' AND end_status = 'dropoff') AS complete_sessions,
       count(*) FILTER (count_events = 1) AS single_event_sessions,
       count(DISTINCT session_id) FILTER (span.number > 0) AS split_rides,
       avg(epoch_us(span.last_ts) - epoch_us(span.first_ts)) / 1e6 AS mean_span_seconds
FROM session_records
GROUP BY ALL
