-- uses: utc_events
SELECT DISTINCT message_id, received_at, rule_name, ride_id
FROM (
    SELECT *, unnest([
        if(isfinite(latitude) AND isfinite(longitude)
           AND abs(latitude) <= 90 AND abs(longitude) <= 180, NULL, 'position'),
        if(latitude = 0 AND longitude = 0, 'no_fix', NULL),
        if(isfinite(meter_reading) AND isfinite(meter_increment)
           AND meter_reading >= 0 AND meter_increment >= 0, NULL, 'meter'),
        if(ride_status IN ('pickup', 'enroute', 'dropoff'), NULL, 'status'),
        if(passenger_count BETWEEN 1 AND 8, NULL, 'passengers')
    ]) AS rule_name
    FROM utc_events
)
WHERE rule_name IS NOT NULL
