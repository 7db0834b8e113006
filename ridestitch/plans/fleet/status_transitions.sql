WITH pairs AS (
    SELECT ride_id, ride_status AS to_status,
           lag(ride_status) OVER (
               PARTITION BY ride_id ORDER BY timestamp, point_idx, ride_status
           ) AS from_status
    FROM (SELECT DISTINCT ride_id, timestamp, point_idx, ride_status FROM ride_events)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT ride_id) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM pairs
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
