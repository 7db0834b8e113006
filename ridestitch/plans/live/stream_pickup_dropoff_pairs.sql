-- uses: first_deliveries
SELECT DISTINCT ON (p.message_id)
       p.message_id AS pickup_id, p.ride_id, p.ts AS pickup_ts,
       d.message_id AS dropoff_id, d.ts AS dropoff_ts
FROM (SELECT * FROM first_deliveries WHERE ride_status = 'pickup') p
LEFT JOIN (SELECT * FROM first_deliveries WHERE ride_status = 'dropoff') d
    ON d.ride_id = p.ride_id AND d.ts BETWEEN p.ts AND p.ts + INTERVAL 2 HOUR
ORDER BY d.ts, d.message_id
