-- uses: ranked_stored, ranked_changes
WITH writes AS (
    SELECT *, max(rank) OVER (
                  PARTITION BY session_id ORDER BY change_id IS NOT NULL, ingested_at, change_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS rival
    FROM (SELECT * FROM ranked_stored UNION ALL BY NAME SELECT * FROM ranked_changes)
)
SELECT dest_table, count(*) AS writes,
       count(DISTINCT session_id) FILTER (rival IS NULL OR rank > rival) AS changed_keys,
       count(*) FILTER (rival IS NULL) AS inserted,
       count(*) FILTER (rank > rival) AS updated,
       count(*) FILTER (rank = rival) AS repeated,
       count(*) FILTER (rank < rival) AS stale
FROM writes
WHERE change_id IS NOT NULL AND session_id <> ''
GROUP BY dest_table
