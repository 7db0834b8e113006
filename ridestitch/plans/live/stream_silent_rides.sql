-- uses: utc_events
SELECT ride_id, received_at AS last_heard_at, received_at + INTERVAL 120 SECOND AS alert_at,
       (sum(count(*)) OVER ride)::BIGINT AS rows_so_far
FROM utc_events
GROUP BY ride_id, received_at
WINDOW ride AS (PARTITION BY ride_id ORDER BY received_at)
QUALIFY coalesce(lead(received_at) OVER ride >= alert_at, true)
    AND NOT bool_or(bool_or(ride_status = 'dropoff')) OVER ride
