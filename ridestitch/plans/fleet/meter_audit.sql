-- uses: first_deliveries
SELECT message_id, ride_id, point_idx,
       lag(meter_reading) OVER ride AS previous_reading, meter_reading,
       round(meter_reading - previous_reading - meter_increment, 4) AS discrepancy,
       if(meter_reading < previous_reading, 'reset', 'jump') AS kind
FROM first_deliveries
WHERE isfinite(meter_reading) AND isfinite(meter_increment)
WINDOW ride AS (PARTITION BY ride_id ORDER BY ts, point_idx, message_id)
QUALIFY point_idx::BIGINT - lag(point_idx) OVER ride = 1 AND abs(discrepancy) > 0.01
