-- Usable points with their number in the track and their position as a unit vector.
-- uses: first_deliveries
SELECT *,
       row_number() OVER (PARTITION BY ride_id ORDER BY ts, point_idx, message_id) AS number,
       [
           cos(radians(latitude)) * cos(radians(longitude)),
           cos(radians(latitude)) * sin(radians(longitude)),
           sin(radians(latitude))
       ] AS unit
FROM first_deliveries
WHERE isfinite(latitude) AND isfinite(longitude)
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
