-- The typed events with their times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(received_at)) AS received_at,
    make_timestamp(epoch_us(watermark)) AS watermark,
    make_timestamp(epoch_us(ts)) AS ts,
    make_timestamp(epoch_us(timestamp)) AS timestamp
)
FROM ride_events
