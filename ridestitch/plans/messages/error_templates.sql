SELECT regexp_replace(
           regexp_replace(split_part(error_message, chr(10), 1), '"[^"]*"', '?', 'g'),
           '[0-9]+', '#', 'g'
       ) AS template,
       count(*) AS error_rows,
       count(DISTINCT input_data) AS distinct_inputs,
       make_timestamp(epoch_us(min(timestamp))) AS first_seen,
       make_timestamp(epoch_us(max(timestamp))) AS last_seen
FROM stored_errors
GROUP BY ALL
