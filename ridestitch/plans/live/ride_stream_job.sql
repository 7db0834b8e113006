-- uses: messages_by_default as session_input, numbered_as_live as numbered
-- uses: session_records, kept_sessions
SELECT * FROM kept_sessions
