-- uses: track_points
WITH RECURSIVE
firsts AS (SELECT * FROM track_points WHERE number = 1),
lasts AS (SELECT DISTINCT ON (ride_id) * FROM track_points ORDER BY number DESC),
continues AS (
    SELECT a.ride_id AS one, b.ride_id AS other
    FROM lasts a
    JOIN firsts b ON b.passenger_count = a.passenger_count
                 AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 30 SECOND
    WHERE a.ride_status <> 'dropoff' AND b.ride_status <> 'pickup'
      AND 2 * 6371000 * asin(list_distance(a.unit, b.unit) / 2) <= 400
),
links AS MATERIALIZED (SELECT one, other FROM continues UNION SELECT other, one FROM continues),
reachable(ride_id, reached) AS (
    SELECT ride_id, ride_id FROM firsts
    UNION
    SELECT ride_id, other FROM reachable JOIN links ON one = reached
)
SELECT ride_id, min(reached) AS chain_id, count(*) AS chain_rides FROM reachable GROUP BY ride_id
