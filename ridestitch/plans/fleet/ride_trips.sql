-- uses: track_steps
WITH pickups AS (
    SELECT DISTINCT ON (ride_id) * FROM track_steps WHERE ride_status = 'pickup' ORDER BY number
),
dropoffs AS (
    SELECT DISTINCT ON (ride_id) * FROM track_steps
    WHERE ride_status = 'dropoff' ORDER BY number DESC
)
SELECT p.ride_id,
       p.ts AS pickup_ts, p.latitude AS pickup_latitude, p.longitude AS pickup_longitude,
       d.ts AS dropoff_ts, d.latitude AS dropoff_latitude, d.longitude AS dropoff_longitude,
       p.passenger_count,
       if(isfinite(d.meter_reading), d.meter_reading, NULL) AS fare,
       (epoch_us(d.ts) - epoch_us(p.ts)) / 1e6 AS duration_seconds,
       (
           SELECT coalesce(sum(s.metres), 0) FROM track_steps s
           WHERE s.ride_id = p.ride_id AND s.number > p.number AND s.number <= d.number
             AND s.metres <= 50 * s.seconds
       ) AS distance_m
FROM pickups p
JOIN dropoffs d ON d.ride_id = p.ride_id AND d.ts > p.ts
