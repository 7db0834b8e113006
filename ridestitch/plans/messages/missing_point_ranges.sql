-- uses: valid_events
WITH points AS (
    SELECT ride_id, point_idx, min(ts) AS after_ts,
           lag(point_idx) OVER ride AS below, lag(max(ts)) OVER ride AS before_ts
    FROM valid_events
    GROUP BY ride_id, point_idx
    WINDOW ride AS (PARTITION BY ride_id ORDER BY point_idx)
)
SELECT ride_id, below + 1 AS first_missing, point_idx - 1 AS last_missing,
       point_idx::BIGINT - below - 1 AS missing_points, before_ts, after_ts
FROM points
WHERE missing_points > 0
