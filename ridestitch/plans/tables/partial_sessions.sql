-- uses: ranked_stored
SELECT session_id, end_status, end_timestamp, count_events, trigger_info = 'EARLY' AS still_open,
       (max(epoch_us(ingested_at)) OVER () - epoch_us(ingested_at)) // 1000000 AS age_seconds
FROM ranked_stored
QUALIFY end_status <> 'dropoff'
