-- uses: ranked_changes
WITH effective AS (
    SELECT * FROM (SELECT DISTINCT * FROM ranked_changes WHERE session_id <> '')
    QUALIFY coalesce(rank > max(rank) OVER (
        PARTITION BY session_id ORDER BY ingested_at, change_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT session_id, (row_number() OVER writes)::INT AS version,
       change_id, count_events, end_status, window_id, trigger_info,
       ingested_at AS valid_from, lead(ingested_at) OVER writes AS valid_to
FROM effective
WINDOW writes AS (PARTITION BY session_id ORDER BY ingested_at, change_id)
