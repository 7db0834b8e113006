-- uses: batch_sessions
SELECT * EXCLUDE (span) FROM batch_sessions
QUALIFY span.last_ts + INTERVAL 40 SECOND <= max(span.last_ts) OVER ()
