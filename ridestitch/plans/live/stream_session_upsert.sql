-- uses: ranked_changes
SELECT DISTINCT ON (session_id)
       dest_table, * EXCLUDE (dest_table, ingested_at, change_id, rank),
       printf('%x', count_events::BIGINT & 4294967295) AS sequence_number
FROM ranked_changes
WHERE session_id <> ''
ORDER BY rank DESC, ingested_at, change_id
