-- uses: utc_events
WITH waits AS (SELECT [0, 10, 30, 60, 300, 3600] AS seconds),
judged AS (
    SELECT *, ts + to_seconds(30 + wait_seconds) <= watermark AS dropped
    FROM (SELECT *, unnest((SELECT seconds FROM waits)) AS wait_seconds FROM utc_events)
),
losses AS (
    SELECT *,
           bool_and(dropped) OVER (PARTITION BY wait_seconds, message_id) AS message_lost,
           bool_and(dropped) OVER (PARTITION BY wait_seconds, ride_id, ride_status) AS status_lost
    FROM judged
)
SELECT wait_seconds,
       count(*) FILTER (NOT dropped AND ts + INTERVAL 30 SECOND <= watermark) AS late_rows,
       count(*) FILTER (dropped) AS dropped_rows,
       count(DISTINCT message_id) FILTER (message_lost) AS lost_messages,
       count(DISTINCT ride_id) FILTER (message_lost) AS rides_affected,
       count(DISTINCT ride_id) FILTER (status_lost AND ride_status = 'dropoff') AS dropoffs_lost
FROM (SELECT unnest(seconds) AS wait_seconds FROM waits)
LEFT JOIN losses USING (wait_seconds)
GROUP BY wait_seconds
