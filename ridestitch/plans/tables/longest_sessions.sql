-- uses: ranked_stored
SELECT begin_day,
       (row_number() OVER (PARTITION BY begin_day ORDER BY duration_ms DESC, session_id))::INT
           AS place,
       session_id, duration_ms, count_events, end_status
FROM (
    SELECT *, begin_timestamp::DATE AS begin_day,
           floor((epoch_us(end_timestamp) - epoch_us(begin_timestamp)) / 1000)::BIGINT
               AS duration_ms
    FROM ranked_stored
)
QUALIFY place <= 10
