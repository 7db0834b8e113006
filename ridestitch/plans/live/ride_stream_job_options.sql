-- uses: messages_without_wait as session_input, numbered_as_live as numbered
-- uses: session_records, kept_sessions
SELECT * REPLACE ('fleet.' || dest_table AS dest_table) FROM kept_sessions
