-- uses: destination_partitions
SELECT dest_table,
       count(*) FILTER (kept) AS kept_partitions,
       sum(if(kept, sessions, 0))::BIGINT AS kept_rows,
       count(*) FILTER (NOT kept) AS expired_partitions,
       sum(if(kept, 0, sessions))::BIGINT AS expired_rows,
       min(ingest_day) FILTER (kept) AS oldest_kept_day
FROM (SELECT *, DATE '2025-04-02' - ingest_day <= 365 AS kept FROM destination_partitions)
GROUP BY dest_table
