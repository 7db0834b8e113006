-- uses: utc_events
SELECT DISTINCT ON (message_id) * FROM utc_events ORDER BY received_at
