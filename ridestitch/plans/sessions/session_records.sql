-- One row per session of `numbered`.
SELECT ride_id AS session_id,
       min(timestamp) AS begin_timestamp,
       max(timestamp) AS end_timestamp,
       count(*)::INT AS count_events,
       first(ride_status ORDER BY timestamp, point_idx, ride_status) AS begin_status,
       last(ride_status ORDER BY timestamp, point_idx, ride_status) AS end_status,
       strftime(min(ts), '[%Y-%m-%dT%H:%M:%S.%gZ..')
           || strftime(max(ts) + to_seconds(gap), '%Y-%m-%dT%H:%M:%S.%gZ)') AS window_id,
       if(max(ts) + to_seconds(gap) <= max(watermark), 'LATE', 'ON_TIME') AS trigger_info,
       {'gap': gap, 'number': session_number, 'first_ts': min(ts), 'last_ts': max(ts)} AS span
FROM numbered
GROUP BY gap, ride_id, session_number
