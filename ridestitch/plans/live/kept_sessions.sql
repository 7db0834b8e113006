-- The row that the upsert keeps of each ride's session_records.
SELECT DISTINCT ON (session_id) 'sessions_' || session_id[1] AS dest_table, * EXCLUDE (span)
FROM session_records
ORDER BY count_events DESC, trigger_info = 'LATE' DESC, end_timestamp DESC, window_id DESC
