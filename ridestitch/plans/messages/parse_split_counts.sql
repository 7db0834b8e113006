-- uses: judged_messages
SELECT date_trunc('hour', received_at) AS received_hour,
       count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(*) - count(error_message) AS events,
       count(error_message) AS errors,
       count(error_message) / count(*) AS error_share
FROM judged_messages
GROUP BY ALL
