-- uses: track_steps
WITH jumps AS (
    SELECT here, before, after,
           if(after.ts = before.ts, 0, here.seconds / (here.seconds + after.seconds)) AS share
    FROM track_steps here
    JOIN track_steps before ON before.ride_id = here.ride_id AND before.number = here.number - 1
    JOIN track_steps after ON after.ride_id = here.ride_id AND after.number = here.number + 1
    WHERE here.metres > 100 + 50 * here.seconds
      AND after.metres > 100 + 50 * after.seconds
      AND 2 * 6371000 * asin(list_distance(before.unit, after.unit) / 2)
          <= 100 + 50 * (here.seconds + after.seconds)
)
SELECT here.message_id, here.ride_id, here.ts,
       before.latitude + share * (after.latitude - before.latitude) AS fixed_latitude,
       before.longitude + share * (after.longitude - before.longitude) AS fixed_longitude
FROM jumps
