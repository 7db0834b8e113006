WITH writes AS (
    SELECT 'sessions_' || left(session_id, 1) AS dest_table,
           session_id,
           count(*) OVER (PARTITION BY session_id) AS of_id,
           count(*) OVER (PARTITION BY left(session_id, 1), floor(epoch(ingested_at) / 60))
               AS of_minute
    FROM session_changes
    WHERE session_id <> ''
)
SELECT dest_table,
       count(*) AS writes,
       count(DISTINCT session_id) AS session_ids,
       first(session_id ORDER BY of_id DESC, session_id) AS busiest_id,
       max(of_id) / count(*) AS busiest_id_share,
       max(of_minute) AS peak_writes_per_minute
FROM writes
GROUP BY dest_table
