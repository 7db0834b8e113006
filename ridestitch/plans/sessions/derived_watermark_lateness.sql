-- uses: utc_events
SELECT DISTINCT message_id, received_at,
       max(ts) OVER (
           ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS derived_watermark,
       CASE
           WHEN ts + INTERVAL 40 SECOND <= derived_watermark THEN 'dropped'
           WHEN ts + INTERVAL 30 SECOND <= derived_watermark THEN 'late'
           ELSE 'on_time'
       END AS verdict
FROM utc_events
