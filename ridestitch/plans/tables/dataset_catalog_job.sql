-- uses: ranked_stored, session_upsert
WITH shown AS (
    SELECT 'loaded' AS stage, ingested_at::DATE AS ingest_day, *
    FROM ranked_stored
    WHERE session_id <> ''
    UNION ALL BY NAME
    SELECT 'merged' AS stage, * FROM session_upsert
    UNION ALL BY NAME
    SELECT 'expired' AS stage, * FROM session_upsert WHERE ingest_day >= DATE '2024-04-02'
)
SELECT stage,
       'fleet.' || dest_table AS table_name,
       count(*) AS row_count,
       sum(count_events)::BIGINT AS event_total,
       count(*) FILTER (end_status <> 'dropoff') AS partial_rows,
       min(ingest_day) AS oldest_day
FROM shown
GROUP BY stage, dest_table
UNION ALL
SELECT unnest(['loaded', 'merged', 'expired']), 'fleet.errors', count(*), NULL, NULL, NULL
FROM stored_errors
HAVING count(*) > 0
