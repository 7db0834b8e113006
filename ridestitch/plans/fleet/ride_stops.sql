-- uses: track_steps
SELECT ride_id, min(ts) AS stop_start, max(ts) AS stop_end, count(*) AS points,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (
    SELECT *, count(*) FILTER (metres >= 10) OVER (PARTITION BY ride_id ORDER BY number) AS run
    FROM track_steps
)
GROUP BY ride_id, run
HAVING stop_end >= stop_start + INTERVAL 60 SECOND
