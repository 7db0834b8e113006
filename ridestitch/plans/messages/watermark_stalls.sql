-- uses: utc_messages
SELECT watermark, min(received_at) AS stalled_from, max(received_at) AS stalled_until,
       count(*) AS deliveries,
       floor((epoch_us(max(received_at)) - epoch_us(watermark)) / 1000)::BIGINT AS max_lag_ms,
       lead(min(received_at)) OVER (ORDER BY watermark) AS resumed_at
FROM utc_messages
GROUP BY watermark
QUALIFY stalled_until >= stalled_from + INTERVAL 60 SECOND
