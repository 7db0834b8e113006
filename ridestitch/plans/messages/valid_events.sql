-- uses: judged_messages
SELECT * EXCLUDE (value, error_message) REPLACE (coalesce(ts, timestamp) AS ts)
FROM judged_messages
WHERE error_message IS NULL
