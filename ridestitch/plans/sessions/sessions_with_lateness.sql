-- uses: events_by_default as session_input, numbered_as_live as numbered, session_records
SELECT * EXCLUDE (span) FROM session_records
