-- uses: valid_events
SELECT hour(timestamp)::INT AS hour_of_day, minute(timestamp)::INT AS minute_of_hour, ride_status,
       count(*) AS events, count(DISTINCT ride_id) AS rides
FROM valid_events
GROUP BY ALL
