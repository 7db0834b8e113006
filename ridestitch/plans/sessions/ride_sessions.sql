-- uses: batch_sessions
SELECT * EXCLUDE (span) FROM batch_sessions
