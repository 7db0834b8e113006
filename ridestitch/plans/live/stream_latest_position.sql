-- uses: utc_events
SELECT DISTINCT ON (ride_id) ride_id, ts, point_idx, latitude, longitude, ride_status, meter_reading
FROM utc_events
WHERE isfinite(latitude) AND isfinite(longitude)
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
ORDER BY ts DESC, point_idx DESC, message_id DESC, received_at DESC
