-- uses: events_by_default as session_input, numbered_by_pause as numbered, session_records
SELECT * EXCLUDE (trigger_info) FROM session_records
