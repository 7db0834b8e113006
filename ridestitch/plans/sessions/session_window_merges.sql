-- uses: utc_events
WITH deliveries AS (
    SELECT DISTINCT message_id, received_at, ride_id, ts, epoch_ms(ts) // 60000 AS minute
    FROM utc_events
),
nearby AS (
    SELECT * REPLACE (unnest([minute - 1, minute, minute + 1]) AS minute) FROM deliveries
)
SELECT d.message_id, d.received_at, d.ride_id, d.ts,
       max(e.ts) FILTER (e.ts <= d.ts) AS left_ts, min(e.ts) FILTER (e.ts >= d.ts) AS right_ts
FROM deliveries d
JOIN nearby e USING (ride_id, minute)
WHERE (e.received_at, e.message_id) < (d.received_at, d.message_id)
  AND abs(epoch_us(e.ts) - epoch_us(d.ts)) < 30000000
GROUP BY ALL
HAVING right_ts >= left_ts + INTERVAL 30 SECOND
