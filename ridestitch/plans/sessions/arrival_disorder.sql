-- uses: first_deliveries
WITH setbacks AS (
    SELECT *, max(epoch_us(ts)) OVER (
                  PARTITION BY ride_id ORDER BY received_at, message_id
              ) - epoch_us(ts) AS setback
    FROM first_deliveries
)
SELECT ride_id, count(*) AS messages, count(*) FILTER (setback > 0) AS out_of_order,
       max(setback) // 1000 AS max_setback_ms,
       floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT AS max_delay_ms
FROM setbacks
GROUP BY ride_id
