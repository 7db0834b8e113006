-- uses: messages_by_default as session_input, numbered_by_pause as numbered, session_records
SELECT date_trunc('hour', span.last_ts) AS hour_start, count(*) AS sessions,
       count(*) FILTER (end_status <> 'dropoff') AS partial_sessions,
       sum(count_events)::BIGINT AS events,
       avg(epoch_us(end_timestamp) - epoch_us(begin_timestamp)) / 1e6 AS mean_seconds
FROM session_records
GROUP BY ALL
