-- uses: ranked_changes
SELECT * EXCLUDE (dest_table, rank) FROM ranked_changes
WHERE ingested_at < TIMESTAMP '2025-04-01'
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY rank DESC, ingested_at, change_id) = 1
UNION
SELECT * EXCLUDE (dest_table, rank) FROM ranked_changes
WHERE ingested_at >= TIMESTAMP '2025-04-01'
