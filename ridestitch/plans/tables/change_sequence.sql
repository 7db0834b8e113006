-- uses: ranked_changes
SELECT DISTINCT change_id, dest_table, 'UPSERT' AS mutation_type,
       printf('%x', count_events::BIGINT & 4294967295) AS sequence_number,
       * EXCLUDE (change_id, dest_table, ingested_at, rank)
FROM ranked_changes
WHERE session_id <> ''
