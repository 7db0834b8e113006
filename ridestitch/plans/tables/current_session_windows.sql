-- uses: ranked_changes
WITH windows AS (
    SELECT DISTINCT ON (session_id, window_id)
           * EXCLUDE (change_id, ingested_at, dest_table, rank),
           try_strptime(window_id[2:25], '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
           try_strptime(window_id[28:51], '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end
    FROM ranked_changes
    WHERE session_id <> ''
      AND window_id = strftime(window_start, '[%Y-%m-%dT%H:%M:%S.%gZ..')
          || strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ)')
    ORDER BY rank DESC, ingested_at, change_id
)
SELECT * FROM windows w
WHERE NOT EXISTS (
    SELECT 1 FROM windows o
    WHERE o.session_id = w.session_id AND o.window_id <> w.window_id
      AND o.window_start <= w.window_start AND o.window_end >= w.window_end
)
