-- uses: judged_messages
SELECT message_id, value AS input_data, error_message, ts AS timestamp
FROM judged_messages
WHERE error_message IS NOT NULL
