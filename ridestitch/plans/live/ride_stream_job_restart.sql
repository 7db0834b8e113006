-- uses: ride_stream_job, parse_errors
SELECT dest_table AS table_name, count(*) AS row_count, sum(count_events)::BIGINT AS event_total,
       count(*) FILTER (trigger_info = 'LATE') AS late_rows
FROM ride_stream_job
GROUP BY dest_table
UNION ALL
SELECT 'errors', count(*), NULL, NULL FROM parse_errors HAVING count(*) > 0
