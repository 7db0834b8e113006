-- The admitted rows of session_input, numbered by session; `gap` and `wait` are in seconds.
-- A session goes on after a time if some event less than a gap later came before it had expired.
WITH admitted AS (
    SELECT * FROM session_input WHERE ts + to_seconds(gap + wait) > watermark
),
continued AS (
    SELECT *,
           min(greatest(ts - to_seconds(gap), watermark - to_seconds(gap + wait))) OVER later < ts
               AS goes_on
    FROM admitted
    WINDOW later AS (
        PARTITION BY ride_id ORDER BY epoch_us(ts) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT *,
       count(*) FILTER (NOT goes_on) OVER (PARTITION BY ride_id ORDER BY ts DESC) AS session_number
FROM continued
