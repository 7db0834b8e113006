-- uses: utc_events
WITH counted AS (
    SELECT DISTINCT ON (window_start, message_id) *
    FROM (
        SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
        FROM utc_events
    )
    WHERE window_start + INTERVAL 310 SECOND > watermark
    ORDER BY received_at
)
SELECT window_start, count(*) AS messages, count(*) FILTER (ride_status = 'pickup') AS pickups,
       sum(if(isfinite(meter_increment), meter_increment, 0)) AS takings
FROM counted
GROUP BY window_start
