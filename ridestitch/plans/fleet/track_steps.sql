-- uses: track_points
SELECT *,
       2 * 6371000 * asin(list_distance(unit, lag(unit) OVER track) / 2) AS metres,
       (epoch_us(ts) - lag(epoch_us(ts)) OVER track) / 1e6 AS seconds,
       point_idx::BIGINT - lag(point_idx) OVER track AS index_rise
FROM track_points
WINDOW track AS (PARTITION BY ride_id ORDER BY number)
