-- uses: judged_messages
WITH bad AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS bucket,
           count(*) AS deliveries, count(error_message) AS errors
    FROM judged_messages
    GROUP BY bucket
    HAVING errors >= 3 AND errors * 5 >= deliveries
),
runs AS (
    SELECT *, bucket - row_number() OVER (ORDER BY bucket) * INTERVAL 10 MINUTE AS run FROM bad
)
SELECT min(bucket) AS burst_start, max(bucket) + INTERVAL 10 MINUTE AS burst_end,
       sum(deliveries)::BIGINT AS deliveries, sum(errors)::BIGINT AS errors,
       max(errors / deliveries) AS peak_share
FROM runs
GROUP BY run
