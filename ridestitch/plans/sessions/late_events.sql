-- uses: utc_events
SELECT message_id, received_at, ride_id, ts,
       if(ts + INTERVAL 40 SECOND <= watermark, 'dropped', 'late') AS verdict,
       (epoch_us(watermark) - epoch_us(ts)) // 1000 - 30000 AS overdue_ms,
       count(*) AS copies
FROM utc_events
WHERE ts + INTERVAL 30 SECOND <= watermark
GROUP BY ALL
