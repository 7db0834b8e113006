-- The rows of `versions` with plain UTC timestamps, their destination and their rank.
SELECT * REPLACE (
           make_timestamp(epoch_us(begin_timestamp)) AS begin_timestamp,
           make_timestamp(epoch_us(end_timestamp)) AS end_timestamp,
           make_timestamp(epoch_us(ingested_at)) AS ingested_at
       ),
       'sessions_' || session_id[1] AS dest_table,
       {
           'count': count_events,
           'firing': CASE trigger_info WHEN 'LATE' THEN 2 WHEN 'ON_TIME' THEN 1 ELSE 0 END,
           'end': epoch_us(end_timestamp),
           'window': window_id
       } AS rank
FROM versions
