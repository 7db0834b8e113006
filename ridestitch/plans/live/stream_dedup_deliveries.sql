-- uses: utc_messages
SELECT DISTINCT ON (message_id) message_id, received_at, ts, value
FROM utc_messages
ORDER BY received_at
