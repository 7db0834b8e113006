-- uses: ride_trips
SELECT floor(pickup_latitude * 100)::INT AS from_row,
       floor(pickup_longitude * 100)::INT AS from_col,
       floor(dropoff_latitude * 100)::INT AS to_row, floor(dropoff_longitude * 100)::INT AS to_col,
       count(*) AS trips, coalesce(sum(fare), 0) AS fare_total,
       median(duration_seconds) AS median_seconds
FROM ride_trips
GROUP BY ALL
