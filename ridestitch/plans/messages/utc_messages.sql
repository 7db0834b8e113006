-- The live deliveries with their times as plain UTC timestamps.
SELECT message_id, value,
       make_timestamp(epoch_us(received_at)) AS received_at,
       make_timestamp(epoch_us(watermark)) AS watermark,
       make_timestamp(epoch_us(ts)) AS ts
FROM ride_messages
