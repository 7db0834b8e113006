-- The rows of session_input, each with the number of its session; `gap` is a column, in seconds.
SELECT *, count(*) FILTER (pause_us >= gap * 1000000) OVER ride AS session_number
FROM (
    SELECT *,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY gap, ride_id ORDER BY ts) AS pause_us
    FROM session_input
)
WINDOW ride AS (PARTITION BY gap, ride_id ORDER BY ts)
