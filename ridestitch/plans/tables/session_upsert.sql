-- uses: ranked_stored, ranked_changes
SELECT DISTINCT ON (session_id)
       dest_table, ingested_at::DATE AS ingest_day,
       * EXCLUDE (dest_table, ingested_at, change_id, rank)
FROM (SELECT * FROM ranked_stored UNION ALL BY NAME SELECT * FROM ranked_changes)
WHERE session_id <> ''
ORDER BY rank DESC, change_id IS NOT NULL, ingested_at, change_id
