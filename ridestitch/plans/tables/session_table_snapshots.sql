-- uses: ranked_changes, session_history
SELECT as_of, count(*) AS sessions,
       count(*) FILTER (end_status <> 'dropoff') AS partial_rows,
       count(*) FILTER (trigger_info = 'EARLY') AS early_rows,
       sum(count_events)::BIGINT AS events
FROM (
    SELECT DISTINCT date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS as_of
    FROM ranked_changes
    WHERE session_id <> ''
)
JOIN session_history ON valid_from < as_of AND as_of <= coalesce(valid_to, 'infinity')
GROUP BY as_of
