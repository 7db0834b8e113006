-- uses: ranked_stored
SELECT dest_table, ingested_at::DATE AS ingest_day,
       count(*) AS sessions, sum(count_events)::BIGINT AS events,
       min(session_id) AS min_session_id, max(session_id) AS max_session_id
FROM ranked_stored
WHERE session_id <> ''
GROUP BY ALL
